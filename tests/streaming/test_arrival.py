from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import ARRIVAL_TIME, assert_rows_equal, delivered, frame
from weirhouse.plans.transport.records import run_shard_counts
from weirhouse.sources.feeds import APP_LOG
from weirhouse.streaming.arrival import run_in_arrival_order
from weirhouse.streaming.runner import READ_ONLY, Pace


def make_records(*seqs: int) -> list[tuple]:
    return [(seq, ARRIVAL_TIME, 0, None, None) for seq in seqs]


def test_out_of_order_record_fails_job_unless_allowed(spark, tmp_path):
    input_path = f"{tmp_path}/inbox"
    output = f"{tmp_path}/out"
    frame(spark, APP_LOG.schema, make_records(10, 30)).write.parquet(input_path)
    run_shard_counts(spark, input_path, output)
    frame(spark, APP_LOG.schema, make_records(20, 40)).write.mode("append").parquet(
        input_path
    )
    with pytest.raises(StreamingQueryException, match="seq 20 has landed after seq 30"):
        run_shard_counts(spark, input_path, output)
    assert run_shard_counts(spark, input_path, output, READ_ONLY).count() == 2
    counts_df = run_shard_counts(
        spark, input_path, output, Pace(accept_stragglers=True)
    )
    assert_rows_equal(counts_df.drop("shard"), [(10, 1), (30, 2), (20, 3), (40, 4)])


def test_restart_mid_backlog_preserves_batch_boundaries_when_limit_changes(
    spark, tmp_path
):
    input_path = delivered(APP_LOG, make_records(*range(6)), tmp_path, files=3)
    total_bytes = sum(path.stat().st_size for path in tmp_path.glob("*/*.parquet"))
    seen_batches = []

    def process_batch(batch):
        seen_batches.append((batch.id, sorted(row.seq for row in batch.rows.collect())))
        if len(seen_batches) == 2:
            raise OSError("crash made up for the test")

    def run_stream(options):
        stream = APP_LOG.stream(spark, input_path, options.whole_backlog)
        run_in_arrival_order(stream, f"{tmp_path}/out", process_batch, options)

    with pytest.raises(StreamingQueryException, match="made up"):
        run_stream(Pace(max_bytes=total_bytes // 3 + 1))
    run_stream(Pace())
    assert seen_batches == [(0, [0, 1]), (1, [2, 3]), (1, [2, 3]), (2, [4, 5])]
