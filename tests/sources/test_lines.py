from __future__ import annotations

from datetime import datetime, timezone

from tests.support import (
    ARRIVAL_TIME,
    make_input_writer,
    assert_rows_equal,
    delivered,
    frame,
)
from weirhouse.plans.behavior.popularity import report_hot_items, run_hot_items
from weirhouse.plans.sensors.intake import READING_FIELDS
from weirhouse.plans.text.words import report_words, run_file_word_counts
from weirhouse.plans.transport.records import run_line_archive
from weirhouse.sources.feeds import SENSOR_LINES
from weirhouse.sources.lines import parse_delimited
from weirhouse.streaming.runner import Pace


def test_parse_delimited_assigns_one_status_per_line(spark):
    expected = {
        "s1,+1,-007": ("ok", "s1", 1, -7),
        ",1,2,,,": ("ok", "", 1, 2),
        '"s, 1,2': ("bad_number", None, None, None),
        "s1,1,2147483648": ("bad_number", None, None, None),
        "s1,,2": ("bad_number", None, None, None),
        **dict.fromkeys(
            ["s1,1,", "s1,1,2,,3", "", ",,", None], ("bad_field_count", *[None] * 3)
        ),
    }
    lines_df = frame(spark, "line string", zip(expected))
    result_df = parse_delimited(lines_df, READING_FIELDS, drop_trailing_empty=True)
    assert_rows_equal(result_df, [(line, *fields) for line, fields in expected.items()])


def test_hot_items_from_csv_in_batch_and_streaming(spark, tmp_path):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "user,item,category,behavior,ts\n1,7,1,pv,10\r\n1,8,1,pv,20\n\n"
    )
    (input_dir / "b.csv").write_text(
        "2,8,1,pv,299\n2,7,1,PV,5\n2,7,1,pv,5,app\n2,7,2147483648,pv,5"
    )
    expected = [(end, 1, 8, 2) for end in range(300, 3_601, 300)]
    assert_rows_equal(report_hot_items(spark, str(input_dir), 1), expected)
    streamed_df = run_hot_items(
        spark, str(input_dir), str(tmp_path / "out"), 1, Pace(max_files=1)
    )
    assert_rows_equal(streamed_df, expected)


def test_word_counts_from_text_files_in_batch_and_streaming(spark, tmp_path):
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    (input_dir / "a.txt").write_text("hello  world\r\nHello\tthere\n")
    (input_dir / "b.txt").write_text("hello")
    expected = [("hello", 2), ("world", 1), ("Hello\tthere", 1)]
    assert_rows_equal(report_words(spark, str(input_dir)), expected)
    streamed_df = run_file_word_counts(
        spark, str(input_dir), str(tmp_path / "out"), Pace(max_files=1)
    )
    assert_rows_equal(streamed_df, expected)


def test_archive_rolls_by_size_and_ignores_uncommitted_files(spark, tmp_path):
    days = [datetime(2024, 2, day, 23, 59, tzinfo=timezone.utc) for day in (28, 29)]
    valid_lines = [
        "\N{BYTE ORDER MARK}first",
        "",
        " padded ",
        *(f"line {n} é" for n in range(300)),
        "",
    ]
    rows = [
        (seq, days[seq >= 250], line)
        for seq, line in enumerate([*valid_lines, None, "a\nb", "c\r"])
    ]
    writer = make_input_writer(SENSOR_LINES, rows, tmp_path, files=2)
    archive_dir = tmp_path / "archive"

    writer.deliver()
    run_line_archive(spark, writer.path, str(archive_dir), roll_bytes=500)
    (archive_dir / "dt=2024-02-28/part-unfinished.txt").write_text("half a li")
    writer.deliver()
    archived_df = run_line_archive(spark, writer.path, str(archive_dir), roll_bytes=500)

    assert_rows_equal(
        archived_df, [(f"{day:%F}", line) for _, day, line in rows[: len(valid_lines)]]
    )
    sizes = [file.stat().st_size for file in archive_dir.glob("dt=*/part-*")]
    assert len(sizes) > 6 and max(sizes) < 520


def test_empty_archive_returns_no_rows(spark, tmp_path):
    source = delivered(SENSOR_LINES, [(1, ARRIVAL_TIME, None)], tmp_path)
    assert_rows_equal(run_line_archive(spark, source, str(tmp_path / "archive")), [])
