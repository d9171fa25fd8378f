from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

from tests.support import ARRIVAL_TIME, make_input_writer, assert_rows_equal
from weirhouse.plans.sensors.windows import run_time_windows
from weirhouse.plans.transport.records import run_relay
from weirhouse.sources.feeds import APP_LOG, SENSOR_READINGS
from weirhouse.streaming.runner import READ_ONLY, Pace


def test_running_job_ingests_new_files_and_allows_concurrent_reads(spark, tmp_path):
    rows = [(seq, ARRIVAL_TIME, "s", 5, 1) for seq in range(2)]
    writer = make_input_writer(SENSOR_READINGS, rows, tmp_path, files=2)
    output = f"{tmp_path}/out"
    with ThreadPoolExecutor(1) as pool:
        options = Pace(interval="100 milliseconds")
        job = pool.submit(run_time_windows, spark, writer.path, output, pace=options)
        while not (spark.streams.active or job.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for expected_count in (1, 2):
                writer.deliver()
                query.processAllAvailable()
                stored_df = run_time_windows(spark, writer.path, output, pace=READ_ONLY)
                assert_rows_equal(
                    stored_df.select("reading_count"), [(expected_count,)]
                )
        finally:
            query.stop()
    assert_rows_equal(job.result().select("reading_count"), [(2,)])


def test_relay_copies_records_exactly_once_including_backdated_files(spark, tmp_path):
    bodies = ["resent", None, "resent", ""]
    rows = [(seq, ARRIVAL_TIME, 0, None, body) for seq, body in enumerate(bodies)]
    writer = make_input_writer(APP_LOG, rows, tmp_path, files=2)
    output = f"{tmp_path}/out"
    writer.deliver()
    run_relay(spark, writer.path, output)
    writer.deliver()
    os.utime(writer.folder / "part-1.parquet", (1_000_000_000,) * 2)
    for _ in range(2):
        copied_df = run_relay(spark, writer.path, output)
        assert_rows_equal(
            copied_df.select("seq", "body"), [(0, "resent"), (2, "resent"), (3, "")]
        )
