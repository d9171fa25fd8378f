from tests.support import assert_rows_equal, frame, get_query_plan
from weirhouse.plans.trade.dimension_sync import get_latest_routed_cells

CHANGE_SCHEMA = "seq bigint, table string, type string, data map<string, string>"
ROUTE_SCHEMA = (
    "table string, sink_table string, columns array<string>, key string, layout bigint"
)
WIDE_COLUMNS = [f"c{number:02}" for number in range(20)]


def test_wide_routes_and_shared_sink_tables_emit_each_cell_once(spark, either_size):
    routes = [
        ("wide", "shared", WIDE_COLUMNS, "id", 1),
        ("narrow", "shared", ["c19", "a"], "code", 1),
        ("bare", "keys", None, "id", 2),
    ]
    changes = [
        (1, "wide", "insert", {"id": "x", **dict.fromkeys(WIDE_COLUMNS[1:], "first")}),
        (4, "wide", "update", {"id": "x", "c09": None, "a": "not listed here"}),
        (
            3,
            "narrow",
            "update",
            {"code": "x", "c19": "third", "c01": "not listed here"},
        ),
        (2, "wide", "update", {"id": "x", "c09": "second", "c19": "second"}),
        (5, "narrow", "insert", {"code": "y", "a": "only"}),
        (6, "wide", "delete", {"id": "x", "c02": "ignored"}),
        (7, "bare", "insert", {"id": "z"}),
        (8, "wide", "insert", {"c03": "without a key"}),
    ]
    cells_df = get_latest_routed_cells(
        frame(spark, CHANGE_SCHEMA, changes), frame(spark, ROUTE_SCHEMA, routes)
    )
    overrides = {
        "a": (None, None),
        "c00": (None, None),
        "c09": (None, 4),
        "c19": ("third", 3),
    }
    expected_x_cells = dict.fromkeys(WIDE_COLUMNS, ("first", 1)) | overrides
    assert_rows_equal(
        cells_df.select("row_key", "column_name", "column_value", "seq"),
        [
            *(("x", name, *cell) for name, cell in expected_x_cells.items()),
            ("y", "a", "only", 5),
            ("y", "c19", None, None),
            ("z", None, None, None),
        ],
    )


def test_rows_are_exploded_into_cells_after_shuffle(spark):
    changes_df = frame(spark, CHANGE_SCHEMA, [(1, "wide", "insert", {"id": "x"})])
    plan = get_query_plan(
        get_latest_routed_cells(
            changes_df,
            frame(spark, ROUTE_SCHEMA, [("wide", "t", WIDE_COLUMNS, "id", 1)]),
        )
    )
    assert plan.index("Generate") < plan.index("Exchange")
