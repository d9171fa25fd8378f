"""DuckDB reference queries used to independently verify the transport results."""

from weirhouse.plans.trade.sql import CART_USER_WINDOW, CHANGES, REGISTER_WINDOW
from weirhouse.plans.traffic import sql as traffic

DATABASE_EXPORT_SQL = REGISTER_WINDOW

SHARD_REPLAY_SQL = """
SELECT shard, row_number() OVER (ORDER BY seq) - 1 AS shard_offset, seq, msg_key, body
FROM app_log WHERE shard = 0 QUALIFY shard_offset >= 2
"""

DATED_FILE_ARCHIVE_SQL = r"""
SELECT strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS dt, line
FROM sensor_lines WHERE NOT regexp_matches(line, '[\n\r]')
"""

KEYED_RECORD_PUBLISH_SQL = """
SELECT seq, split_part(line, ',', 1) AS record_key, line || '2' AS record_value,
       if(contains(record_value, 's1'), 0, 1) AS shard
FROM sensor_lines WHERE line IS NOT NULL
"""

UPSERT_TOPIC_PUBLISH_SQL = f"""
WITH {CHANGES}
SELECT id, count(*) OVER (PARTITION BY id) AS record_count, seq AS last_seq,
       type = 'delete' AS deleted, value ->> 'user_id' AS user_id, value ->> 'sku_id' AS sku_id,
       TRY_CAST(value ->> 'sku_num' AS BIGINT) AS sku_num
FROM (SELECT *, CASE WHEN is_upsert THEN data END AS value FROM shop)
WHERE tbl = 'cart_info' AND id IS NOT NULL AND (is_upsert OR type = 'delete')
QUALIFY seq = max(seq) OVER (PARTITION BY id)
"""

SERVED_SUMMARIES_SQL = f"""
SELECT summary, stt, edt, vc, ch, ar, is_new, source, keyword, uv_ct, sv_ct, pv_ct, dur_sum, uj_ct,
       keyword_count, home_uv_ct, good_detail_uv_ct, back_ct, uu_ct, cart_add_uu_ct, register_ct
FROM (
    SELECT 'traffic_window' AS summary, * FROM ({traffic.TRAFFIC_WINDOW_SQL}) UNION ALL BY NAME
    SELECT 'keyword_window' AS summary, * FROM ({traffic.KEYWORD_WINDOW_SQL}) UNION ALL BY NAME
    SELECT 'page_uv_window' AS summary, * FROM ({traffic.PAGE_UV_WINDOW_SQL}) UNION ALL BY NAME
    SELECT 'login_window' AS summary, * FROM ({traffic.LOGIN_WINDOW_SQL}) UNION ALL BY NAME
    SELECT 'cart_user_window' AS summary, * FROM ({CART_USER_WINDOW}) UNION ALL BY NAME
    SELECT 'register_window' AS summary, * FROM ({REGISTER_WINDOW})
)
"""

COMMITTED_GROUP_BACKLOG_SQL = """
WITH records AS (
    SELECT r.*, (
        SELECT arg_min(m.kind, m.shard_offset) FROM topic_log m
        WHERE m.shard = r.shard AND m.txn_id = r.txn_id AND m.kind IN ('commit', 'abort')
    ) AS outcome
    FROM topic_log r WHERE kind = 'record' AND shard_offset IS NOT NULL
),
saved AS (
    SELECT shard, arg_max(next_offset, seq) AS position FROM topic_positions
    WHERE group_id = 'warehouse' AND next_offset IS NOT NULL GROUP BY 1
)
SELECT shard, shard_offset, seq, msg_key, body
FROM records LEFT JOIN saved USING (shard)
WINDOW so_far AS (PARTITION BY shard ORDER BY shard_offset)
QUALIFY (txn_id IS NULL OR outcome = 'commit') AND (position IS NULL OR shard_offset >= position)
    AND NOT bool_or(txn_id IS NOT NULL AND outcome IS NULL) OVER so_far
"""
