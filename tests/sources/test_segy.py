from __future__ import annotations

from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.sources.segy_files import (
    expected_catalog_row,
    expected_gather_rows,
    build_segy_file,
    expected_trace_rows,
)
from tests.support import assert_rows_equal, configured, frame
from weirhouse.plans.seismic.archive import (
    report_archive,
    report_gathers,
    run_conversion,
    segy_gather_quality,
)
from weirhouse.sources.segy import SegyFolder, read_traces_from_contents
from weirhouse.storage import SnapshotTable

# Synthetic test files; the last six are intentionally invalid.
FILES = {
    "ibm.sgy": build_segy_file(
        1, [[0xC276A000, 0x41100000, 0x80000000], [0x7FFFFFFF, 0x00000001, 0]]
    ),
    "int32.sgy": build_segy_file(2, [[-(2**31), 2**31 - 1]], text=bytes(range(256))),
    "nested/int 16.sgy": build_segy_file(3, [[n, -n, 0] for n in range(41)]),
    "ieee.sgy": build_segy_file(
        5, [[1.5, -inf], [0.0, -0.0], [nan, inf]], per_gather=0
    ),
    "bytes.sgy.gz": build_segy_file(8, [[-1], [127]]),
    "header_only.sgy": build_segy_file(2, [], samples=5),
    "empty.sgy": b"",
    "short.sgy": b"\x40" * 3599,
    "cut.sgy": build_segy_file(2, [[1, 2], [3, 4]])[:-1],
    "fixed_point.sgy": build_segy_file(4, [[1]]),
    "no_samples.sgy": build_segy_file(2, [[1]], samples=0),
    "negative_samples.sgy": build_segy_file(2, [[1]], samples=-60),
}


@pytest.fixture
def folder(tmp_path) -> str:
    for name, content in {**FILES, "_SUCCESS": b"", ".hidden.crc": b"x"}.items():
        path = tmp_path / "an archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "an archive")


def test_catalog_lists_every_file(spark, folder):
    catalog_df = report_archive(spark, folder)
    assert_rows_equal(
        catalog_df.drop("text_header"),
        [expected_catalog_row(*file) for file in FILES.items()],
    )


def test_text_header_decoding_matches_jvm(spark, folder):
    text = (
        report_archive(spark, folder)
        .filter("file_name = 'int32.sgy'")
        .first()
        .text_header
    )
    with configured(spark, {"spark.sql.legacy.javaCharsets": "true"}):
        decoded_df = spark.range(1).select(
            F.decode(F.lit(FILES["int32.sgy"][:3200]), "IBM1047")
        )
        assert text == decoded_df.first()[0]


@pytest.mark.parametrize("block_bytes", [1, 1_000, 1 << 20])
def test_conversion_is_independent_of_block_size(spark, folder, tmp_path, block_bytes):
    traces_df = run_conversion(spark, folder, str(tmp_path / "out"), block_bytes)
    assert_rows_equal(traces_df, expected_trace_rows(FILES))
    files_df = frame(spark, "file_name string, content binary", FILES.items())
    assert_rows_equal(
        read_traces_from_contents(files_df, block_bytes=block_bytes), traces_df
    )


def test_ibm_float_decoding_is_exact_and_normalizes_negative_zero(spark):
    files_df = frame(
        spark, "file_name string, content binary", [("ibm", FILES["ibm.sgy"])]
    )
    typical, extreme = (
        row.trace_data
        for row in read_traces_from_contents(files_df).sort("trace_no").collect()
    )
    assert repr(typical) == "[-118.625, 1.0, 0.0]"
    assert extreme == [(2**24 - 1) * 16.0**57, 16.0**-70, 0.0]


def test_conversion_records_rejected_files_and_uses_snappy(spark, folder, tmp_path):
    with configured(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        run_conversion(spark, folder, str(tmp_path / "out"))
    statuses = [expected_catalog_row(*file)[:3] for file in FILES.items()]
    rejected_df = SnapshotTable(spark, str(tmp_path / "out/rejected")).read()
    assert_rows_equal(
        rejected_df, [(name, status) for name, _, status in statuses if status != "ok"]
    )
    files = list((tmp_path / "out/traces").rglob("part-*.parquet"))
    assert files and all(file.name.endswith(".snappy.parquet") for file in files)


def test_single_file_is_split_across_partitions(spark, folder):
    archive = SegyFolder(spark, folder)
    traces_df = archive.traces(archive.catalog().filter("traces = 41"), block_bytes=500)
    assert traces_df.select(F.spark_partition_id()).distinct().count() > 1


def test_gather_quality_skips_non_finite_samples(spark, folder):
    assert_rows_equal(report_gathers(spark, folder), expected_gather_rows(FILES))


def test_gather_quality_matches_reference_for_full_archive(spark, data_dir):
    columns = pq.read_table(Path(data_dir, "segy_files.parquet")).to_pydict()
    files = dict(zip(columns["file_name"], columns["content"]))
    assert_rows_equal(segy_gather_quality(spark, data_dir), expected_gather_rows(files))


def test_paginated_listing_returns_all_visible_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("weirhouse.sources.segy._LISTING_PAGE", 2)
    names = ["a", "b b", "c%20", "é"]
    for name in [*names, "_hidden", ".hidden"]:
        (tmp_path / name).write_bytes(b"short")
    assert_rows_equal(
        SegyFolder(spark, str(tmp_path)).catalog().select("file_name"), zip(names)
    )
