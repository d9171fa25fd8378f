"""Edge-case tests for the trade jobs."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow.parquet as pq

from tests.plans.feeds import (
    ONE_FILE_PER_TRIGGER,
    make_change_event,
    write_change_feed,
    dictionary,
    write_image_feed,
)
from tests.support import (
    ARRIVAL_TIME,
    make_input_writer,
    to_arrow_table,
    assert_rows_equal,
    frame,
)
from weirhouse.plans.trade import (
    backfill,
    capture,
    dimension_sync,
    engagement,
    orders,
    payments,
    refunds,
)
from weirhouse.plans.trade.model import extract_fields
from weirhouse.sources.feeds import DB_CHANGES, ROUTE_CHANGES, ROW_CHANGES
from weirhouse.streaming import tables

NOON = "2024-03-01 12:00:05"


def test_cart_adds_include_only_inserts_and_quantity_increases(spark, tmp_path):
    def make_cart_event(change_type, quantity, source="s", **old):
        return make_change_event(
            "cart_info", change_type, old=old, sku_num=quantity, source_type=source
        )

    escaped_json = json.dumps(make_cart_event("insert", 1)).replace(
        "cart_info", "cart\\u005finfo"
    )
    events = [
        make_cart_event("insert", 2),
        make_cart_event("update", 10, sku_num=2),
        make_cart_event("update", 9, sku_num=10),
        make_cart_event("update", 9, is_checked=0),
        make_cart_event("insert", 3, source="unknown"),
        {**make_cart_event("insert", 4), "database": "shop_test"},
        make_cart_event("insert", "many"),
        escaped_json.replace('"sku_num"', '"cart_price": 99999999999999.99, "sku_num"'),
    ]
    inputs = write_change_feed(tmp_path, events), dictionary(tmp_path, "s")
    assert_rows_equal(
        engagement.run_cart_adds(spark, *inputs, f"{tmp_path}/out").select(
            "sku_num", "cart_price"
        ),
        [(2, None), (8, None), (None, None), (1, Decimal("99999999999999.99"))],
    )


def test_late_coupon_replaces_null_padded_rows_in_wide_table(spark, tmp_path):
    old_values = {"order_status": "1001", "operate_time": None}
    events = [
        make_change_event("order_detail", id=1, order_id=9, source_type="s"),
        make_change_event("order_detail", id=2, order_id=9, source_type="s"),
        make_change_event("order_info", id=9),
        make_change_event(
            "order_info", "update", old=old_values, id=9, order_status="1003"
        ),
        make_change_event(
            "order_detail_coupon", order_detail_id=2, order_id="wrong", coupon_id=5
        ),
    ]
    inputs = write_change_feed(tmp_path, events, files=3), dictionary(tmp_path, "s")
    wide_df = orders.run_order_wide(
        spark, *inputs, f"{tmp_path}/out", ONE_FILE_PER_TRIGGER
    )
    assert_rows_equal(
        wide_df.select("id", "coupon_id", "change_type"),
        [
            (*line, op)
            for line in [("1", None), ("2", "5")]
            for op in ("insert", "update")
        ],
    )
    assert wide_df.filter("change_type = 'update'").first().old == old_values


def test_paid_lines_use_last_received_payment_within_905_seconds(spark, tmp_path):
    def make_payment_event(ts, payment_type="p"):
        fields = {"order_id": 9, "payment_status": "1602", "payment_type": payment_type}
        return make_change_event(
            "payment_info", "update", ts, callback_time=str(ts), **fields
        )

    events = [
        make_payment_event(1_000),
        make_change_event("order_info", id=9),
        make_change_event("order_detail", ts=1_000, id=1, order_id=9, source_type="s"),
        make_change_event("order_detail", ts=9_000, id=2, order_id=9, source_type="s"),
        make_payment_event(95),
        make_payment_event(1_906),
        make_payment_event(1_001, payment_type="unknown"),
    ]
    inputs = write_change_feed(tmp_path, events, files=2), dictionary(
        tmp_path, "s", "p"
    )
    paid_df = payments.run_paid_lines(
        spark, *inputs, f"{tmp_path}/out", ONE_FILE_PER_TRIGGER
    )
    assert_rows_equal(paid_df.select("order_detail_id", "callback_time"), [("1", "95")])


def test_refunds_are_reattributed_when_product_brand_changes(spark, tmp_path):
    refund_fields = {
        "order_id": 9,
        "refund_type": "r",
        "refund_reason_type": "r",
        "create_time": NOON,
    }
    events = [
        make_change_event(
            "order_info",
            "update",
            old={"order_status": "1002"},
            id=9,
            order_status="1005",
        ),
        make_change_event("order_refund_info", sku_id=1, **refund_fields),
        make_change_event("order_refund_info", sku_id=2, **refund_fields),
        make_change_event("sku_info", id=1, tm_id=7),
        make_change_event("sku_info", "update", id=1, tm_id=8),
        make_change_event("sku_info", id=2, tm_id=8),
        make_change_event("base_trademark", id=8, tm_name="Eight"),
        make_change_event("base_trademark", "delete", id=8),
    ]
    inputs = write_change_feed(tmp_path, events, files=2), dictionary(tmp_path, "r")
    summary_df = refunds.run_refund_summary(
        spark, *inputs, f"{tmp_path}/out", ONE_FILE_PER_TRIGGER
    )
    assert_rows_equal(
        summary_df.select("stt", "trademark_name", "user_id", "refund_count"),
        [("2024-03-01 12:00:00", "Eight", None, 1)],
    )


def test_upsert_preserves_missing_columns_and_applies_explicit_nulls(spark, tmp_path):
    def make_rule(table, primary_key=None):
        sink_config = {
            "sinkTable": f"dim_{table}",
            "sinkColumns": "code,name,size,never",
        }
        return {"sourceTable": table, "sinkPk": primary_key, **sink_config}

    rules = [
        ("r", None, make_rule("a", "code")),
        ("c", None, make_rule("idle")),
        ("c", None, make_rule("b")),
    ]
    routes = write_image_feed(
        ROUTE_CHANGES, tmp_path, [*rules, ("d", make_rule("b"), None)]
    )
    events = [
        make_change_event(
            "a", "bootstrap-insert", code="x", name="first", size=1, unlisted="u"
        ),
        make_change_event("b", id=1, name="unrouted"),
        make_change_event("a", name="no key"),
        make_change_event("a", "update", code="x", size=None),
        make_change_event("a", "delete", code="x", name="deleted"),
    ]
    source = write_change_feed(tmp_path, events, files=2)
    output = f"{tmp_path}/out"
    cells_df = dimension_sync.run_dimension_sync(
        spark, source, routes, output, ONE_FILE_PER_TRIGGER
    )
    store = dimension_sync.DimensionStore(spark, output)
    assert cells_df.count() == 4
    assert_rows_equal(store.table("dim_a"), [("x", "first", None, None)])
    assert store.table("dim_idle").columns == ["code", "name", "size", "never", "id"]
    assert_rows_equal(store.table("dim_idle"), [])


def test_latest_routing_rules_apply_retroactively(spark, tmp_path):
    def make_rule(table, columns):
        return {"sourceTable": table, "sinkTable": table, "sinkColumns": columns}

    initial_rules = [
        ("r", None, make_rule(table, "id")) for table in ("kept", "altered", "dropped")
    ]
    rule_changes = [
        ("u", None, make_rule("altered", "name")),
        ("c", None, make_rule("added", "name")),
    ]
    rule_changes += [("d", make_rule("dropped", "id"), None)]
    events = [
        make_change_event(table, id=1, name="n")
        for table in ("kept", "altered", "dropped", "added")
    ]
    rows = [
        (seq, ARRIVAL_TIME, 0, json.dumps(event))
        for seq, event in enumerate(events + [{}] * 4)
    ]
    writer = make_input_writer(DB_CHANGES, rows, tmp_path, files=2)
    for rules in (initial_rules, initial_rules + rule_changes):
        writer.deliver()
        routes = write_image_feed(ROUTE_CHANGES, tmp_path / str(len(rules)), rules)
        cells_df = dimension_sync.run_dimension_sync(
            spark, writer.path, routes, f"{tmp_path}/out"
        )
    assert_rows_equal(
        cells_df.drop("row_key"),
        [("kept", "id", "1"), ("altered", "name", "n"), ("added", "name", "n")],
    )


def test_mirror_applies_deletes_and_reinserts(spark, tmp_path):
    def row(key, name=None):
        return {"id": key, "name": name}

    images = [
        ("r", None, row("a", "1")),
        ("c", None, row("b", "2")),
        ("d", row("a"), None),
    ]
    images += [("u", None, row("a")), ("d", row("b"), None), ("m", None, row("c"))]
    source = write_image_feed(ROW_CHANGES, tmp_path, images, files=2)
    mirror_df = capture.run_mirror(
        spark, source, f"{tmp_path}/out", pace=ONE_FILE_PER_TRIGGER
    )
    assert_rows_equal(mirror_df.select("data.id", "data.name", "seq"), [("a", None, 3)])


def test_backfill_rerun_overwrites_tables(spark, tmp_path):
    lookup_path = dictionary(tmp_path, "s")
    output = tmp_path / "out"
    first = write_change_feed(
        tmp_path / "first", [make_change_event("user_info", id=1, create_time="never")]
    )
    second = write_change_feed(
        tmp_path / "second",
        [make_change_event("user_info", id=1, create_time=NOON)] * 2,
    )
    totals_df = backfill.run_trade_backfill(spark, first, lookup_path, str(output))
    assert_rows_equal(totals_df, [("user_register", None, 1, None)])
    totals_df = backfill.run_trade_backfill(spark, second, lookup_path, str(output))
    assert_rows_equal(totals_df, [("user_register", "2024-03-01", 2, None)])
    assert (output / "user_register/version-1/date_id=2024-03-01").is_dir()


def test_unpaid_orders_are_reported_when_payment_stream_is_idle(spark, tmp_path):
    def make_payment_event(order_id, ts):
        return make_change_event(
            "payment_info", "update", ts, order_id=order_id, payment_status="1602"
        )

    events = [make_payment_event(9, 90), make_change_event("order_info", ts=100, id=9)]
    events += [
        make_change_event("order_info", ts=3_600 * hour, id=hour)
        for hour in range(1, 6)
    ]
    events += [
        make_payment_event(1, 3_601),
        make_change_event("order_info", ts=200, id=8),
    ]
    source = write_change_feed(tmp_path, events, files=2)
    output = f"{tmp_path}/out"
    alerts_df = payments.run_unpaid_order_alerts(
        spark, source, output, pace=ONE_FILE_PER_TRIGGER
    )
    assert_rows_equal(alerts_df.select("order_id"), zip("1234"))
    assert_rows_equal(
        spark.read.parquet(f"{output}/late_left").select("order_id"), [("8",)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/late_right").select("order_id"), [("1",)]
    )


def test_rule_changes_apply_without_new_data_and_keep_unlisted_primary_key(
    spark, tmp_path
):
    def make_rule(table):
        return {"sourceTable": table, "sinkTable": table, "sinkColumns": "name"}

    source = write_change_feed(
        tmp_path, [make_change_event(table, id=1, name="n") for table in "ab"]
    )
    routes = tmp_path / "route_changes.parquet"
    output = f"{tmp_path}/out"
    images = [
        {"op": "c", "after": make_rule("a")},
        {"op": "d", "before": make_rule("a")},
    ]
    images.append({"op": "c", "after": make_rule("b")})
    for num_changes, table in [(1, "a"), (3, "b")]:
        rows = [
            (seq, ARRIVAL_TIME, json.dumps(image))
            for seq, image in enumerate(images[:num_changes])
        ]
        pq.write_table(to_arrow_table(ROUTE_CHANGES.schema, rows), routes)
        cells_df = dimension_sync.run_dimension_sync(spark, source, str(routes), output)
        assert_rows_equal(cells_df, [(table, "1", "name", "n")])
    dimension_df = dimension_sync.DimensionStore(spark, output).table("b")
    assert_rows_equal(dimension_df.select("id", "name"), [("1", "n")])


def test_quantities_and_prices_are_not_trimmed_or_rounded(spark):
    raw_values = [" 3 ", "3", "10.505", "10.500", "1.05e1", "1e-3", "1" * 15]
    raw_df = frame(spark, "text string", zip(raw_values))
    changes_df = raw_df.selectExpr("map('sku_num', text, 'price', text) AS data")
    parsed_rows = [
        (3, 3),
        (None, Decimal("10.5")),
        (None, Decimal("10.5")),
        (int("1" * 15), None),
    ]
    assert_rows_equal(
        changes_df.select(*extract_fields("sku_num", "price")),
        parsed_rows + [(None, None)] * 3,
    )
