"""Independent DuckDB SQL reference queries for testing the behavior jobs."""

_INTEGER_PATTERN = "[+-]?[0-9]+"

ACTIONS = f"""
SELECT * FROM (
    SELECT TRY_CAST(part[1] AS BIGINT) AS user_id, TRY_CAST(part[2] AS BIGINT) AS item_id,
           TRY_CAST(part[3] AS INT) AS category_id, part[4] AS behavior,
           TRY_CAST(part[5] AS BIGINT) AS ts
    FROM (
        SELECT string_split(line, ',') AS part FROM behavior_lines
        WHERE regexp_full_match(line, '{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN},[^,]*,{_INTEGER_PATTERN}')
    )
)
WHERE COLUMNS(*) IS NOT NULL
"""

KEY_BUCKET_LAYOUT = f"""
SELECT CAST((user_id % 16 + 16) % 16 AS INT) AS bucket_id, count(*) AS record_count,
       count(DISTINCT user_id) AS user_count, min(ts) AS min_ts, max(ts) AS max_ts
FROM ({ACTIONS}) GROUP BY ALL
"""

CART_BUY_STREAM_JOIN = f"""
WITH actions AS ({ACTIONS})
SELECT user_id, item_id, cart.ts AS cart_ts, buy.ts AS buy_ts
FROM actions cart JOIN actions buy USING (user_id, item_id)
WHERE cart.behavior = 'cart' AND buy.behavior = 'buy'
"""
