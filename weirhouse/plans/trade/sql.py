"""Independent DuckDB SQL reference queries for testing the trade results."""


def _text_fields_sql(alias: str, *columns: str) -> str:
    return ", ".join(f"{alias}.data ->> '{column}' AS {column}" for column in columns)


def _money_field_sql(alias: str, column: str) -> str:
    return f"TRY_CAST({alias}.data ->> '{column}' AS DECIMAL(16, 2))"


def _quantity_field_sql(json_expr: str, column: str) -> str:
    return f"TRY_CAST({json_expr} ->> '{column}' AS BIGINT)"


def _time(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                     THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def _format_date_sql(expr: str) -> str:
    return f"strftime({_time(expr)}, '%Y-%m-%d')"


def _date_field_sql(alias: str, column: str) -> str:
    return _format_date_sql(f"{alias}.data ->> '{column}'")


def _cdc_image_ctes(feed: str, key: str) -> str:
    return f"""
    images AS (
        SELECT seq, j, j ->> 'op' AS op, if(op = 'd', (j -> 'before'), (j -> 'after')) AS data
        FROM (SELECT seq, CASE WHEN json_valid(body) THEN body END AS j FROM {feed})
        WHERE op IN ('r', 'c', 'u', 'd') AND (data ->> '{key}') IS NOT NULL
    ),
    current AS (
        SELECT * FROM images
        QUALIFY seq = max(seq) OVER (PARTITION BY data ->> '{key}') AND op <> 'd'
    )
    """


CHANGES = """
changes AS (
    SELECT seq, body, j ->> 'database' AS db, j ->> 'table' AS tbl, j ->> 'type' AS type,
           CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> 'ts' AS BIGINT) END AS ts,
           j -> 'data' AS data, j -> 'old' AS old,
           j ->> '$.data.id' AS id, j ->> '$.data.order_id' AS order_id,
           type IN ('insert', 'update', 'bootstrap-insert') AS is_upsert,
           CASE WHEN type = 'update' AND (j ->> '$.old.order_status') IS NOT NULL
                THEN j ->> '$.data.order_status' END AS new_status
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM db_changes)
    WHERE json_type(j, '$.data') = 'OBJECT'
),
shop AS (SELECT * FROM changes WHERE db = 'shop'),
dimensions AS (
    SELECT * FROM changes WHERE is_upsert QUALIFY seq = max(seq) OVER (PARTITION BY tbl, id)
)
"""

_WINDOW_BOUNDS = """
    CAST(time_bucket(INTERVAL 10 SECOND, moment) AS VARCHAR) AS stt,
    CAST(time_bucket(INTERVAL 10 SECOND, moment) + INTERVAL 10 SECOND AS VARCHAR) AS edt
"""

DB_CHANGE_DECODE = f"""
WITH {CHANGES}
SELECT seq, db AS database_name, tbl AS table_name, type AS change_type, ts, id AS row_id,
       CAST(len(json_keys(data)) AS INT) AS field_count,
       coalesce(list_sort(json_keys(old)), []) AS changed_columns
FROM changes
"""

CHANGE_FEED_DECODE = f"""
WITH {_cdc_image_ctes("row_changes", "id")}
SELECT seq, j ->> '$.source.db' AS database_name, j ->> '$.source.table' AS table_name,
       CASE op WHEN 'r' THEN 'bootstrap-insert' WHEN 'c' THEN 'insert'
               WHEN 'u' THEN 'update' ELSE 'delete' END AS change_type,
       {_text_fields_sql("images", "id", "name")},
       op = 'u' AND (j ->> '$.before.name') IS DISTINCT FROM name AS name_changed,
       CASE WHEN name_changed THEN j ->> '$.before.name' END AS old_name,
       CAST(floor(TRY_CAST(j ->> 'ts_ms' AS BIGINT) / 1000) AS BIGINT) AS ts
FROM images
"""

CHANGE_FEED_MIRROR = f"""
WITH {_cdc_image_ctes("row_changes", "id")}
SELECT {_text_fields_sql("c", "id", "name")}, seq AS last_seq FROM current c
"""

# DuckDB also parses fractional numbers as doubles, so extract the exact digits from the raw JSON.
DIM_SYNC = rf"""
WITH {CHANGES}, {_cdc_image_ctes("route_changes", "sourceTable")},
cells AS (
    SELECT c.seq, c.body, c.data, rule.data ->> 'sinkTable' AS sink_table,
           c.data ->> coalesce(nullif(rule.data ->> 'sinkPk', ''), 'id') AS row_key,
           unnest(string_split(rule.data ->> 'sinkColumns', ',')) AS column_name
    FROM changes c JOIN current rule ON c.tbl = (rule.data ->> 'sourceTable') WHERE is_upsert
)
SELECT sink_table, row_key, column_name,
       last(
           CASE WHEN json_type(data, column_name) = 'DOUBLE'
                THEN regexp_extract(body, '"data".*?"' || column_name || '":\s*([-+.\deE]+)', 1)
                ELSE data ->> column_name END
           ORDER BY seq
       ) FILTER (json_exists(data, column_name)) AS column_value
FROM cells WHERE row_key IS NOT NULL GROUP BY ALL
"""

CART_ADD_FACT = f"""
WITH {CHANGES}
SELECT seq, id, {_text_fields_sql("c", "user_id", "sku_id")}, {_money_field_sql("c", "cart_price")} AS cart_price,
       {_quantity_field_sql("data", "sku_num")} - if(type = 'insert', 0, {_quantity_field_sql("old", "sku_num")})
           AS sku_num,
       {_text_fields_sql("c", "sku_name", "is_checked", "create_time", "operate_time")},
       {_text_fields_sql("c", "is_ordered", "order_time")},
       dic_code AS source_type_id, dic_name AS source_type_name, {_text_fields_sql("c", "source_id")}
FROM shop c JOIN base_dic ON dic_code = (data ->> 'source_type')
WHERE tbl = 'cart_info' AND (type = 'insert' OR type = 'update' AND sku_num > 0)
"""

COUPON_GET_FACT = f"""
WITH {CHANGES}
SELECT seq, id, {_text_fields_sql("c", "coupon_id", "user_id")}, {_date_field_sql("c", "get_time")} AS date_id,
       {_text_fields_sql("c", "get_time")}, ts
FROM changes c WHERE tbl = 'coupon_use' AND type = 'insert'
"""

COUPON_ORDER_FACT = f"""
WITH {CHANGES}
SELECT seq, id, {_text_fields_sql("c", "coupon_id", "user_id")}, order_id,
       {_date_field_sql("c", "using_time")} AS date_id, data ->> 'using_time' AS order_time, ts
FROM changes c
WHERE tbl = 'coupon_use' AND type = 'update'
  AND (old ->> 'coupon_status') = '1401' AND (data ->> 'coupon_status') = '1402'
"""

COUPON_PAY_FACT = f"""
WITH {CHANGES}
SELECT seq, id, {_text_fields_sql("c", "coupon_id", "user_id")}, order_id,
       {_date_field_sql("c", "used_time")} AS date_id, data ->> 'used_time' AS payment_time, ts
FROM changes c WHERE tbl = 'coupon_use' AND type = 'update' AND payment_time IS NOT NULL
"""

FAVORITE_ADD_FACT = f"""
WITH {CHANGES}
SELECT seq, id, {_text_fields_sql("c", "user_id", "sku_id")}, {_date_field_sql("c", "create_time")} AS date_id,
       {_text_fields_sql("c", "create_time")}, ts
FROM changes c
WHERE tbl = 'favor_info' AND (type = 'insert' OR type = 'update' AND (data ->> 'is_cancel') = '0')
"""

COMMENT_FACT = f"""
WITH {CHANGES}
SELECT seq, id, {_text_fields_sql("c", "user_id", "sku_id")}, order_id,
       {_date_field_sql("c", "create_time")} AS date_id, {_text_fields_sql("c", "create_time")},
       dic_code AS appraise_code, dic_name AS appraise_name, ts
FROM changes c JOIN base_dic ON dic_code = (data ->> 'appraise')
WHERE tbl = 'comment_info' AND type = 'insert'
"""

USER_REGISTER_FACT = f"""
WITH {CHANGES}
SELECT seq, id AS user_id, {_date_field_sql("c", "create_time")} AS date_id, {_text_fields_sql("c", "create_time")}, ts
FROM changes c WHERE tbl = 'user_info' AND type = 'insert'
"""

REGISTER_WINDOW = f"""
SELECT {_WINDOW_BOUNDS}, count(*) AS register_ct
FROM (SELECT {_time("create_time")} AS moment FROM ({USER_REGISTER_FACT}))
WHERE moment IS NOT NULL GROUP BY ALL
"""

_TIMESTAMPED_CART_ADDS = f"""
    SELECT seq, user_id, {_time("coalesce(operate_time, create_time)")} AS moment
    FROM ({CART_ADD_FACT}) WHERE user_id IS NOT NULL AND moment IS NOT NULL
"""

CART_USER_WINDOW = f"""
SELECT {_WINDOW_BOUNDS}, count(*) AS cart_add_uu_ct
FROM (
    SELECT * FROM ({_TIMESTAMPED_CART_ADDS})
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, CAST(moment AS DATE))
)
GROUP BY ALL
"""

DAILY_CART_USERS = f"""
SELECT CAST(strftime(moment, '%Y%m%d') AS INT) AS date_key, count(DISTINCT user_id) AS total
FROM ({_TIMESTAMPED_CART_ADDS}) GROUP BY ALL
"""

_LINE_COLUMNS = """
    order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id,
    source_id, source_type_id, source_type_name, sku_num, order_price, split_activity_amount,
    split_coupon_amount
"""

_ORDER_WIDE_CTES = f"""{CHANGES},
wide AS (
    SELECT d.id, d.order_id, {_text_fields_sql("d", "sku_id", "sku_name", "source_id", "create_time")},
           {_text_fields_sql("o", "user_id", "province_id", "order_status", "operate_time")},
           {_text_fields_sql("a", "activity_id", "activity_rule_id")}, {_text_fields_sql("c", "coupon_id")},
           dic_code AS source_type_id, dic_name AS source_type_name,
           {_quantity_field_sql("d.data", "sku_num")} AS sku_num,
           {_money_field_sql("d", "order_price")} AS order_price,
           {_money_field_sql("d", "split_activity_amount")} AS split_activity_amount,
           {_money_field_sql("d", "split_coupon_amount")} AS split_coupon_amount,
           {_money_field_sql("d", "split_total_amount")} AS split_total_amount,
           o.type AS change_type, o.old ->> 'order_status' AS old_order_status, o.new_status,
           d.ts AS line_ts, d.seq AS line_seq, o.seq AS order_seq,
           a.seq AS activity_seq, c.seq AS coupon_seq
    FROM shop d
    JOIN shop o ON o.tbl = 'order_info' AND o.id = d.order_id
    LEFT JOIN shop a ON a.tbl = 'order_detail_activity' AND (a.data ->> 'order_detail_id') = d.id
    LEFT JOIN shop c ON c.tbl = 'order_detail_coupon' AND (c.data ->> 'order_detail_id') = d.id
    JOIN base_dic ON dic_code = (d.data ->> 'source_type')
    WHERE d.tbl = 'order_detail'
),
payments AS (
    SELECT seq AS payment_seq, ts AS payment_ts, order_id,
           {_text_fields_sql("c", "payment_type", "callback_time")}
    FROM changes c
    WHERE tbl = 'payment_info' AND type = 'update' AND (data ->> 'payment_status') = '1602'
)
"""

ORDER_WIDE_FACT = f"""
WITH {_ORDER_WIDE_CTES}
SELECT id, {_LINE_COLUMNS}, order_status, {_format_date_sql("create_time")} AS date_id, create_time,
       {_format_date_sql("operate_time")} AS operate_date_id, operate_time, split_total_amount,
       change_type, old_order_status
FROM wide
"""

ORDER_DETAIL_FACT = f"""
WITH {_ORDER_WIDE_CTES}
SELECT id, {_LINE_COLUMNS}, create_time, split_total_amount FROM wide WHERE change_type = 'insert'
"""

ORDER_CANCEL_FACT = f"""
WITH {_ORDER_WIDE_CTES}
SELECT id, {_LINE_COLUMNS}, operate_time AS cancel_time, split_total_amount
FROM wide WHERE new_status = '1003'
"""

PAYMENT_SUCCESS_FACT = f"""
WITH {_ORDER_WIDE_CTES}
SELECT id AS order_detail_id, {_LINE_COLUMNS}, dic_code AS payment_type_code,
       dic_name AS payment_type_name, callback_time, split_total_amount AS split_payment_amount
FROM wide JOIN payments USING (order_id) JOIN base_dic ON dic_code = payment_type
WHERE change_type = 'insert' AND id IS NOT NULL AND abs(payment_ts - line_ts) <= 905
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY payment_seq DESC, line_seq DESC, order_seq DESC, activity_seq DESC, coupon_seq DESC
) = 1
"""

ORDER_PAYMENT_TIMEOUT = f"""
WITH {_ORDER_WIDE_CTES}
SELECT seq AS order_seq, id AS order_id, ts AS order_ts, payment_seq, payment_ts, payment_type
FROM changes LEFT JOIN payments ON payments.order_id = id AND abs(payment_ts - ts) <= 905
WHERE tbl = 'order_info' AND type = 'insert' AND ts IS NOT NULL
"""

UNPAID_ORDER_ALERTS = f"""
WITH {CHANGES},
timed AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM changes
)
SELECT seq AS order_seq, id AS order_id, ts AS order_ts
FROM timed o
WHERE tbl = 'order_info' AND type = 'insert'
  AND coalesce(high < ts + 910, true) AND ts + 910 <= (SELECT max(ts) FROM changes)
  AND NOT EXISTS (
      SELECT 1 FROM timed p
      WHERE p.tbl = 'payment_info' AND p.type = 'update' AND (p.data ->> 'payment_status') = '1602'
        AND p.order_id = o.id AND abs(p.ts - o.ts) <= 905 AND coalesce(p.high < o.ts + 910, true)
  )
"""

ORDER_REFUND_FACT = f"""
WITH {CHANGES}
SELECT r.id, {_text_fields_sql("r", "user_id", "order_id", "sku_id")}, {_text_fields_sql("o", "province_id")},
       {_date_field_sql("r", "create_time")} AS date_id, {_text_fields_sql("r", "create_time")},
       kind.dic_code AS refund_type_code, kind.dic_name AS refund_type_name,
       why.dic_code AS refund_reason_type_code, why.dic_name AS refund_reason_type_name,
       {_text_fields_sql("r", "refund_reason_txt")}, {_quantity_field_sql("r.data", "refund_num")} AS refund_num,
       {_money_field_sql("r", "refund_amount")} AS refund_amount, r.ts
FROM changes r
JOIN changes o ON o.tbl = 'order_info' AND o.new_status = '1005' AND o.id = r.order_id
JOIN base_dic kind ON kind.dic_code = (r.data ->> 'refund_type')
JOIN base_dic why ON why.dic_code = (r.data ->> 'refund_reason_type')
WHERE r.tbl = 'order_refund_info' AND r.type = 'insert'
"""

REFUND_SUCCESS_FACT = f"""
WITH {CHANGES}
SELECT p.id, {_text_fields_sql("o", "user_id")}, {_text_fields_sql("p", "order_id", "sku_id")},
       {_text_fields_sql("o", "province_id")}, dic_code AS payment_type_code, dic_name AS payment_type_name,
       {_date_field_sql("p", "callback_time")} AS date_id, {_text_fields_sql("p", "callback_time")},
       {_quantity_field_sql("r.data", "refund_num")} AS refund_num,
       {_money_field_sql("p", "total_amount")} AS refund_amount, p.ts
FROM changes p
JOIN changes o ON o.tbl = 'order_info' AND o.new_status = '1006' AND o.id = p.order_id
JOIN changes r ON r.tbl = 'order_refund_info' AND r.order_id = p.order_id
              AND (r.data ->> 'sku_id') = (p.data ->> 'sku_id')
JOIN base_dic ON dic_code = (p.data ->> 'payment_type')
WHERE p.tbl = 'refund_payment' AND (p.data ->> 'refund_status') = '0702'
"""

_PRODUCTS_CTE = f"""{CHANGES},
products AS (
    SELECT s.id AS sku_id, {_text_fields_sql("s", "sku_name")},
           s.data ->> 'tm_id' AS trademark_id, t.data ->> 'tm_name' AS trademark_name,
           {_text_fields_sql("s", "category3_id")}, c3.data ->> 'name' AS category3_name,
           {_text_fields_sql("c3", "category2_id")}, c2.data ->> 'name' AS category2_name,
           {_text_fields_sql("c2", "category1_id")}, c1.data ->> 'name' AS category1_name
    FROM dimensions s
    LEFT JOIN dimensions t ON t.tbl = 'base_trademark' AND t.id = (s.data ->> 'tm_id')
    LEFT JOIN dimensions c3 ON c3.tbl = 'base_category3' AND c3.id = (s.data ->> 'category3_id')
    LEFT JOIN dimensions c2 ON c2.tbl = 'base_category2' AND c2.id = (c3.data ->> 'category2_id')
    LEFT JOIN dimensions c1 ON c1.tbl = 'base_category1' AND c1.id = (c2.data ->> 'category1_id')
    WHERE s.tbl = 'sku_info'
),
lines AS (
    SELECT seq, id, order_id, {_text_fields_sql("c", "sku_id")}, {_money_field_sql("c", "order_price")} AS order_price
    FROM changes c WHERE tbl = 'order_detail' AND type = 'insert'
)
"""

REFUND_WINDOW_SQL = f"""
WITH {_PRODUCTS_CTE},
refunds AS (SELECT *, {_time("create_time")} AS moment FROM ({ORDER_REFUND_FACT}))
SELECT {_WINDOW_BOUNDS}, trademark_id, trademark_name, category1_id, category1_name, category2_id,
       category2_name, category3_id, category3_name, user_id,
       count(DISTINCT order_id) AS refund_count
FROM refunds LEFT JOIN products USING (sku_id) WHERE moment IS NOT NULL GROUP BY ALL
"""

ORDER_LINE_ENRICH_SQL = f"""
WITH {_PRODUCTS_CTE} SELECT * EXCLUDE order_price FROM lines LEFT JOIN products USING (sku_id)
"""

ORDER_LINE_SKU_AS_OF_SQL = f"""
WITH {_PRODUCTS_CTE},
versions AS (SELECT * FROM changes WHERE tbl = 'sku_info' AND is_upsert)
SELECT lines.seq, lines.id, sku_id, order_price, v.seq AS version_seq, {_text_fields_sql("v", "sku_name")},
       {_money_field_sql("v", "price")} AS list_price
FROM lines ASOF LEFT JOIN versions v ON v.id = sku_id AND v.seq < lines.seq
"""

ORDER_LIFECYCLE_SQL = f"""
WITH {CHANGES}
SELECT id AS order_id, {_text_fields_sql("c", "user_id", "order_status")},
       {_money_field_sql("c", "total_amount")} AS total_amount, {_text_fields_sql("c", "create_time")},
       min(ts) FILTER (new_status = '1002') OVER whole AS paid_ts,
       min(ts) FILTER (new_status = '1003') OVER whole AS cancelled_ts,
       min(ts) FILTER (new_status = '1005') OVER whole AS refund_asked_ts,
       min(ts) FILTER (new_status = '1006') OVER whole AS refunded_ts
FROM shop c WHERE tbl = 'order_info' AND id IS NOT NULL AND (is_upsert OR type = 'delete')
WINDOW whole AS (PARTITION BY id)
QUALIFY seq = max(seq) OVER whole AND is_upsert
"""

SPLIT_ORDER_ROOTS_SQL = f"""
WITH RECURSIVE {CHANGES},
placed AS (
    SELECT id, {_text_fields_sql("c", "parent_order_id")}
    FROM shop c WHERE tbl = 'order_info' AND id IS NOT NULL AND is_upsert
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
tree(id, root_order_id, depth) AS (
    SELECT o.id, o.id, 0 FROM placed o ANTI JOIN placed parent ON parent.id = o.parent_order_id
    UNION ALL
    SELECT placed.id, root_order_id, depth + 1 FROM tree JOIN placed ON parent_order_id = tree.id
)
SELECT id AS order_id, parent_order_id, root_order_id, depth FROM placed LEFT JOIN tree USING (id)
"""

PROVINCE_ORDER_AMOUNT_SQL = f"""
WITH {CHANGES},
inserted AS (
    SELECT * FROM shop WHERE type = 'insert' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY tbl, id)
)
SELECT CAST(replace({_date_field_sql("d", "create_time")}, '-', '') AS INT) AS date_key,
       {_text_fields_sql("o", "province_id")}, p.data ->> 'name' AS province_name,
       count(DISTINCT o.id) AS order_count,
       CAST(coalesce(sum({_money_field_sql("d", "split_total_amount")}), 0) AS DECIMAL(26, 2))
           AS order_amount
FROM inserted d
JOIN inserted o ON o.tbl = 'order_info' AND o.id = d.order_id
LEFT JOIN dimensions p ON p.tbl = 'base_province' AND p.id = (o.data ->> 'province_id')
WHERE d.tbl = 'order_detail' AND date_key IS NOT NULL GROUP BY ALL
"""

PROVINCE_ORDER_WINDOW_SQL = f"""
WITH {CHANGES},
inserted AS (
    SELECT *, {_time("data ->> 'create_time'")} AS moment
    FROM shop WHERE type = 'insert' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY tbl, id)
),
placed AS (
    SELECT id AS order_id, {_text_fields_sql("o", "province_id")} FROM inserted o WHERE tbl = 'order_info'
),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, CAST(moment AS DATE) ORDER BY moment) AS n
    FROM inserted WHERE tbl = 'order_detail' AND moment IS NOT NULL
)
SELECT {_WINDOW_BOUNDS}, province_id, count(*) FILTER (n = 1) AS order_count, count(*) AS line_count,
       coalesce(sum({_money_field_sql("d", "split_total_amount")}), 0) AS order_amount
FROM lines d JOIN placed USING (order_id) GROUP BY ALL
"""

_SYNCED_DIMENSIONS_CTE = f"""{_cdc_image_ctes("route_changes", "sourceTable")},
synced AS (
    SELECT rule.data ->> 'sourceTable' AS tbl, row_key,
           map(list(column_name), list(column_value)) AS data
    FROM ({DIM_SYNC}) JOIN current rule ON sink_table = (rule.data ->> 'sinkTable') GROUP BY 1, 2
),
found AS MATERIALIZED (
    SELECT tbl, data, data['id'] AS id FROM synced
    QUALIFY row_key = min(row_key) OVER (PARTITION BY tbl, id)
),
products AS (
    SELECT s.id AS sku_id, s.data['tm_id'] AS trademark_id, t.data['tm_name'] AS trademark_name,
           s.data['category3_id'] AS category3_id,
           c2.data['category1_id'] AS category1_id, c1.data['name'] AS category1_name
    FROM found s
    LEFT JOIN found t ON t.tbl = 'base_trademark' AND t.id = s.data['tm_id']
    LEFT JOIN found c3 ON c3.tbl = 'base_category3' AND c3.id = s.data['category3_id']
    LEFT JOIN found c2 ON c2.tbl = 'base_category2' AND c2.id = c3.data['category2_id']
    LEFT JOIN found c1 ON c1.tbl = 'base_category1' AND c1.id = c2.data['category1_id']
    WHERE s.tbl = 'sku_info'
)
"""

PAID_SALES_REPORT_SQL = f"""
WITH {_SYNCED_DIMENSIONS_CTE}
SELECT {_format_date_sql("callback_time")} AS date_id, trademark_id, trademark_name, category1_id,
       category1_name, province_id, p.data['name'] AS province_name,
       u.data['user_level'] AS user_level, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(split_payment_amount), 0) AS DECIMAL(26, 2)) AS paid_amount
FROM ({PAYMENT_SUCCESS_FACT}) LEFT JOIN products USING (sku_id)
LEFT JOIN found u ON u.tbl = 'user_info' AND u.id = user_id
LEFT JOIN found p ON p.tbl = 'base_province' AND p.id = province_id
WHERE date_id IS NOT NULL GROUP BY ALL
"""


def _build_control_totals_sql(
    fact_name: str, sql: str, date_expr: str = "date_id", amount: str = "NULL"
) -> str:
    return f"""
    SELECT '{fact_name}' AS fact, {date_expr} AS date_id, count(*) AS row_count,
           CAST(sum({amount}) AS DECIMAL(26, 2)) AS amount
    FROM ({sql}) GROUP BY 2
    """


TRADE_WAREHOUSE_BACKFILL_SQL = " UNION ALL ".join(
    [
        _build_control_totals_sql(
            "cart_add",
            CART_ADD_FACT,
            _format_date_sql("coalesce(operate_time, create_time)"),
        ),
        _build_control_totals_sql(
            "order_detail",
            ORDER_DETAIL_FACT,
            _format_date_sql("create_time"),
            "split_total_amount",
        ),
        _build_control_totals_sql(
            "order_cancel",
            ORDER_CANCEL_FACT,
            _format_date_sql("cancel_time"),
            "split_total_amount",
        ),
        _build_control_totals_sql(
            "payment_success",
            PAYMENT_SUCCESS_FACT,
            _format_date_sql("callback_time"),
            "split_payment_amount",
        ),
        _build_control_totals_sql(
            "order_refund", ORDER_REFUND_FACT, amount="refund_amount"
        ),
        _build_control_totals_sql(
            "refund_success", REFUND_SUCCESS_FACT, amount="refund_amount"
        ),
        _build_control_totals_sql("coupon_get", COUPON_GET_FACT),
        _build_control_totals_sql("coupon_order", COUPON_ORDER_FACT),
        _build_control_totals_sql("coupon_pay", COUPON_PAY_FACT),
        _build_control_totals_sql("favorite_add", FAVORITE_ADD_FACT),
        _build_control_totals_sql("comment", COMMENT_FACT),
        _build_control_totals_sql("user_register", USER_REGISTER_FACT),
    ]
)

_SYNCED_REFUND_WINDOW_SQL = f"""
WITH {_SYNCED_DIMENSIONS_CTE}, refunds AS (SELECT *, {_time("create_time")} AS moment FROM ({ORDER_REFUND_FACT}))
SELECT {_WINDOW_BOUNDS}, trademark_id, category3_id, user_id, count(DISTINCT order_id) AS refund_count
FROM refunds LEFT JOIN products USING (sku_id) WHERE moment IS NOT NULL GROUP BY ALL
"""

TRADE_WAREHOUSE_TOTALS_SQL = f"""
SELECT 'dimension' AS layer, sink_table AS table_name, CAST(NULL AS VARCHAR) AS date_id,
       count(DISTINCT row_key) AS row_count, CAST(NULL AS DECIMAL(26, 2)) AS total
FROM ({DIM_SYNC}) GROUP BY ALL
UNION ALL
SELECT 'fact', *
FROM ({TRADE_WAREHOUSE_BACKFILL_SQL} UNION ALL {_build_control_totals_sql("order_wide", ORDER_WIDE_FACT)})
UNION ALL
SELECT 'summary', * FROM (
    {_build_control_totals_sql("cart_user_window", CART_USER_WINDOW, "stt[:10]", "cart_add_uu_ct")} UNION ALL
    {_build_control_totals_sql("register_window", REGISTER_WINDOW, "stt[:10]", "register_ct")} UNION ALL
    {_build_control_totals_sql("refund_window", _SYNCED_REFUND_WINDOW_SQL, "stt[:10]", "refund_count")}
)
"""
