from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    configured,
    frame,
    get_query_plan,
    count_scanned_rows,
)
from weirhouse.operators.joins import split_by_bloom_filter
from weirhouse.operators.totals import row_count
from weirhouse.storage import (
    SharedPath,
    SnapshotTable,
    run_in_parallel,
    materialize,
    publish,
    create_scratch_dir,
    scratch_scope,
)
from weirhouse.streaming import tables
from weirhouse.streaming.tables import (
    AppendTable,
    FirstSeenTable,
    HistoryTable,
    KeyedTable,
    TotalsTable,
    matching,
    with_id_numbers,
)

SCHEMA = "key string, seq bigint"


def test_append_table_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ["key"])
    for batch_id, rows in [
        (0, [("a", 1)]),
        (1, []),
        (2, [(None, 2)]),
        (2, [("again", 3)]),
    ]:
        table.write(frame(spark, SCHEMA, rows), batch_id)
    assert_rows_equal(AppendTable(spark, str(tmp_path)).read(), [("a", 1), (None, 2)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("key", "seq"), table.read()
    )
    assert_rows_equal(table.before(2), [("a", 1)])
    assert table.before(0) is None


def test_write_fails_after_checkpoint_loss(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    df = spark.range(1)
    table.write(df, 0)
    table.write(df, 1)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.write(df, 0)


def test_empty_table_preserves_schema(spark, tmp_path):
    AppendTable(spark, str(tmp_path), ["key"]).write(frame(spark, SCHEMA, []), 0)
    assert AppendTable(spark, str(tmp_path)).read().dtypes == [
        ("key", "string"),
        ("seq", "bigint"),
    ]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no micro-batch"):
        AppendTable(spark, str(tmp_path)).read()


def test_compaction_keeps_earlier_versions_readable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_FAN_IN", 2)
    table = TotalsTable(
        spark, f"{tmp_path}/totals", ["key"], {"n": row_count()}, ["key"]
    )
    for batch_id in range(7):
        table.add(frame(spark, SCHEMA, [("a", batch_id)]), batch_id)
    for num_batches in range(1, 8):
        assert_rows_equal(table.before(num_batches), [("a", num_batches)])
    batch_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert batch_dirs == {"batch=0-3", "batch=4-5", "batch=6"}


def test_upsert_updates_deletes_and_reinserts_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_FAN_IN", 2)
    table = KeyedTable(spark, f"{tmp_path}/rows", ["key"])
    changes = [
        ([("a", 1), ("b", 1), ("c", 1), (None, 1)], []),
        ([("a", 2)], ["a", "b"]),
        ([], ["c", "unknown"]),
        ([("b", 4)], []),
    ]
    for batch_id, (rows, deleted_keys) in enumerate(changes):
        table.upsert(
            frame(spark, SCHEMA, rows),
            batch_id,
            frame(spark, "key string", zip(deleted_keys)),
        )
    assert_rows_equal(table.read(), [("a", 2), ("b", 4), (None, 1)])


def test_first_seen_table_keeps_only_first_row_per_key(spark, tmp_path):
    table = FirstSeenTable(spark, str(tmp_path), ["key"])
    first_df = frame(spark, SCHEMA, [("a", 2), ("a", 1), (None, 3)])
    second_df = frame(spark, SCHEMA, [("a", 4), (None, 5), ("A", 6)])
    assert_rows_equal(table.admit(first_df, 0), [("a", 1), (None, 3)])
    assert_rows_equal(table.admit(second_df, 1), [("A", 6)])
    assert_rows_equal(table.admit(second_df, 1), [("A", 6)])


def test_outlier_keys_do_not_widen_pushed_down_range_filter(spark, as_if_large):
    keys_df = spark.range(3).union(spark.range(3_000, 4_000, 2))
    filtered_df = matching(keys_df, ["id"])(materialize(spark.range(5_000)))
    assert_rows_equal(filtered_df, keys_df)
    pushed_filters = (
        get_query_plan(filtered_df).split("PushedFilters")[1].splitlines()[0]
    )
    assert "In(id, [0,1,2,3000," in pushed_filters
    assert "And(GreaterThanOrEqual(id,3394),LessThanOrEqual(id,3998))" in pushed_filters


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.replace(spark.range(1))
    assert_rows_equal(table.read(), [(0,)])


def test_version_numbering_continues_when_only_latest_snapshot_remains(spark, tmp_path):
    publish(spark.range(1), f"{tmp_path}/version-9")
    table = SnapshotTable(spark, str(tmp_path))
    assert_rows_equal(table.read(), [(0,)])
    table.replace(spark.range(2))
    assert table.current_folder() == f"{tmp_path}/version-10"


def test_compacted_dir_is_readable_without_source_batches(spark, tmp_path):
    publish(
        frame(spark, "key string, n bigint", [("a", 16)]),
        f"{tmp_path}/t.merged/batch=0-15",
    )
    table = TotalsTable(spark, f"{tmp_path}/t", ["key"], {"n": row_count()})
    assert_rows_equal(table.read(), [("a", 16)])
    table.add(frame(spark, SCHEMA, [("a", 1)]), 16)
    assert_rows_equal(table.read(), [("a", 17)])


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, allow_core_confs), configured(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert create_scratch_dir(spark).startswith(f"{tmp_path}/")


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dirs = [
            create_scratch_dir(spark),
            *run_in_parallel(spark, lambda: create_scratch_dir(spark)),
        ]
        assert all(SharedPath(spark, path).exists() for path in scoped_dirs)
    assert not any(SharedPath(spark, path).exists() for path in scoped_dirs)
    assert SharedPath(spark, outer_dir).exists()


def test_plain_parquet_read_has_no_duplicates_after_compaction(spark, tmp_path):
    path = f"{tmp_path}/facts"
    for batch_id in range(17):
        batch_df = frame(spark, SCHEMA, [(f"k{batch_id}", batch_id), ("k0", 99)])
        FirstSeenTable(spark, path, ["key"]).admit(batch_df, batch_id)
    stored_df = FirstSeenTable(spark, path, ["key"]).read()
    assert any("batch=0-15" in name for name in stored_df.inputFiles())
    assert_rows_equal(stored_df, [(f"k{n}", n) for n in range(17)])
    assert_rows_equal(spark.read.parquet(path).select("key", "seq"), stored_df)


def test_id_lookup_scan_stays_bounded_as_history_grows(spark, tmp_path, as_if_large):
    def make_order_ids(start, stop):
        return spark.range(start, stop, numPartitions=1).selectExpr(
            "string(id) AS order_id"
        )

    def measure_lookup_scan(num_batches):
        # Look up recent IDs, one ID that is a digit shorter, and late IDs spread across the history.
        end_id = num_batches * 20_000
        late_df = frame(
            spark, "order_id string", [(str(end_id * n // 9),) for n in range(9)]
        )
        keys_df = (
            make_order_ids(end_id - 2_000, end_id)
            .union(late_df)
            .union(make_order_ids(99_999, 100_000))
        )
        matched_df = history.before(num_batches, matching(keys_df, ["order_id"]))
        assert matched_df.count() == 2_010
        return count_scanned_rows(matched_df)

    history = HistoryTable(spark, f"{tmp_path}/history")
    for batch_id in range(32):
        batch_df = make_order_ids(batch_id * 20_000, (batch_id + 1) * 20_000)
        history.write(with_id_numbers(batch_df, "order_id"), batch_id)
    assert measure_lookup_scan(32) <= 1.2 * measure_lookup_scan(8) < 25_000


def test_unordered_state_is_bloom_filtered_before_shuffle(spark, as_if_large):
    devices_df = spark.range(50_000).selectExpr(
        "IF(id = 0, NULL, md5(string(id))) AS mid", "id"
    )
    keys_df = devices_df.filter("id % 10 = 0")
    assert_rows_equal(matching(keys_df, ["mid"])(materialize(devices_df)), keys_df)
    num_candidates, num_pruned = (
        df.count() for df in split_by_bloom_filter(devices_df, keys_df, ["mid"])
    )
    assert 5_000 <= num_candidates < 5_100 and num_candidates + num_pruned == 50_000
