"""Test all layers of the streaming trade warehouse against their reference SQL."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import IncrementalFileWriter, assert_matches_sql
from weirhouse.plans.trade.refunds import RefundSummary
from weirhouse.plans.trade.sales import report_paid_sales
from weirhouse.plans.trade.sql import PAID_SALES_REPORT_SQL, TRADE_WAREHOUSE_TOTALS_SQL
from weirhouse.plans.trade.warehouse import run_trade_warehouse
from weirhouse.sources.feeds import BASE_DIC, DB_CHANGES, ROUTE_CHANGES


def test_all_layers_recover_after_stop_and_crash(
    spark, data_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("crash made up for the test")

    def run_next_batch():
        writer.deliver()
        lookup_paths = ROUTE_CHANGES.path(data_dir), BASE_DIC.path(data_dir)
        return run_trade_warehouse(spark, writer.path, *lookup_paths, output)

    writer = IncrementalFileWriter(
        pq.read_table(Path(DB_CHANGES.path(data_dir))), tmp_path / "feed", files=3
    )
    output = str(tmp_path / "out")
    run_next_batch()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(RefundSummary, "advance", simulate_crash)
        run_next_batch()
    assert (
        assert_matches_sql(run_next_batch(), TRADE_WAREHOUSE_TOTALS_SQL, data_dir) > 0
    )
    sales_df = report_paid_sales(spark, f"{output}/payment_success", output)
    assert assert_matches_sql(sales_df, PAID_SALES_REPORT_SQL, data_dir) > 0
