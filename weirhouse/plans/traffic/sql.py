"""DuckDB reference queries used to independently verify the traffic results."""

from weirhouse.plans.trade.sql import USER_REGISTER_FACT

_LOGS_CTE = """
parsed AS (
    SELECT seq, body, CASE WHEN json_valid(body) THEN body END AS j
    FROM app_log WHERE body IS NOT NULL
),
judged AS (
    SELECT *,
           CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.ts' AS BIGINT) END AS ts,
           coalesce(json_type(j, '$.start') = 'OBJECT', false) AS is_launch,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN (j ->> '$.common.mid') IS NULL THEN 'no_mid'
                WHEN ts IS NULL THEN 'bad_ts'
                WHEN NOT is_launch AND json_type(j, '$.page') IS DISTINCT FROM 'OBJECT'
                THEN 'no_content' END AS reason
    FROM parsed
),
logged AS (
    SELECT seq, j, ts, is_launch,
           j ->> '$.common.mid' AS mid, j ->> '$.common.uid' AS uid,
           j ->> '$.common.is_new' AS logged_is_new, j ->> '$.common.vc' AS vc,
           j ->> '$.common.ch' AS ch, j ->> '$.common.ar' AS ar,
           j ->> '$.page.page_id' AS page_id, j ->> '$.page.last_page_id' AS last_page_id,
           j ->> '$.page.item' AS item, j ->> '$.page.item_type' AS item_type,
           CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.page.during_time' AS BIGINT) END AS during_time,
           CAST(epoch_ms(ts) AS DATE) AS day,
           time_bucket(INTERVAL 10 SECOND, epoch_ms(ts)) AS window_start
    FROM judged WHERE reason IS NULL
),
logs AS (
    SELECT *,
           first_value(CASE WHEN logged_is_new = '1' THEN day ELSE day - 1 END)
               OVER (PARTITION BY mid ORDER BY seq) AS first_visit,
           CASE WHEN logged_is_new = '1' AND day <> first_visit THEN '0'
                ELSE logged_is_new END AS is_new
    FROM logged
),
views AS (SELECT *, last_page_id IS NULL AS is_entry FROM logs WHERE NOT is_launch)
"""

_BOUNCE_REASON = """
    CASE WHEN NOT is_entry THEN NULL
         WHEN coalesce(lead(ts) OVER trail - ts >= 10000, true) THEN 'timeout'
         WHEN lead(is_entry) OVER trail THEN 'reentry' END
"""
_DEVICE_WINDOW = "trail AS (PARTITION BY mid ORDER BY ts, seq)"

_VISITS_CTE = f"""{_LOGS_CTE},
visits AS (
    SELECT *, {_BOUNCE_REASON} AS reason,
           is_entry AND seq = min(seq) OVER (PARTITION BY mid, day, is_entry) AS is_first
    FROM views WINDOW {_DEVICE_WINDOW}
)
"""

_WINDOW_BOUNDS = """
    CAST(window_start AS VARCHAR) AS stt, CAST(window_start + INTERVAL 10 SECOND AS VARCHAR) AS edt
"""

LOG_QUARANTINE_SQL = (
    f"WITH {_LOGS_CTE} SELECT seq, reason, body FROM judged WHERE reason IS NOT NULL"
)

LOG_TYPED_DECODE_SQL = f"""
WITH {_LOGS_CTE}
SELECT seq, mid, uid, logged_is_new AS is_new, ar, j ->> '$.common.ba' AS ba, ch,
       j ->> '$.common.md' AS md, j ->> '$.common.os' AS os, vc,
       page_id, last_page_id, item, item_type, during_time, j ->> '$.start.entry' AS entry,
       TRY_CAST(j ->> '$.start.loading_time' AS BIGINT) AS loading_time,
       TRY_CAST(j ->> '$.err.error_code' AS BIGINT) AS error_code,
       CAST(coalesce(json_array_length(j, '$.displays'), 0) AS INT) AS display_ct,
       CAST(coalesce(json_array_length(j, '$.actions'), 0) AS INT) AS action_ct,
       ts, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS event_time
FROM logs
"""

NEW_VISITOR_REPAIR_SQL = f"""
WITH {_LOGS_CTE}
SELECT seq, mid, ts, CAST(first_visit AS VARCHAR) AS first_visit_date, logged_is_new, is_new
FROM logs
"""

LOG_SPLIT_SQL = f"""
WITH {_LOGS_CTE},
lists AS (
    SELECT *, 'display' AS kind, json_extract(j, '$.displays[*]') AS list FROM views
    UNION ALL
    SELECT *, 'action', json_extract(j, '$.actions[*]') FROM views
),
elements AS (
    SELECT *, unnest(list) AS element, CAST(generate_subscripts(list, 1) - 1 AS INT) AS pos
    FROM lists
)
SELECT kind, seq, pos, mid, is_new, page_id, element ->> '$.item' AS detail,
       CASE WHEN kind = 'display' THEN ts ELSE TRY_CAST(element ->> '$.ts' AS BIGINT) END AS ts
FROM elements
UNION ALL
SELECT 'page', seq, NULL, mid, is_new, page_id, item, ts FROM views
UNION ALL
SELECT 'start', seq, NULL, mid, is_new, page_id, j ->> '$.start.entry', ts
FROM logs WHERE is_launch
UNION ALL
SELECT 'error', seq, NULL, mid, is_new, page_id, j ->> '$.err.msg', ts
FROM logs WHERE (j ->> '$.err') IS NOT NULL
UNION ALL
SELECT 'dirty', seq, NULL, NULL, NULL, NULL, NULL, NULL FROM judged WHERE reason IS NOT NULL
"""

UNIQUE_VISITOR_DETAIL_SQL = f"""
WITH {_VISITS_CTE}
SELECT mid, CAST(day AS VARCHAR) AS date_id, seq, ts, page_id, uid, vc, ch, ar, is_new
FROM visits WHERE is_first
"""

BOUNCE_DETAIL_SQL = f"""
WITH {_VISITS_CTE} SELECT seq, mid, ts, page_id, ch, reason FROM visits WHERE reason IS NOT NULL
"""

BOUNCE_LIVE_STREAM_SQL = f"""
WITH {_LOGS_CTE},
accepted AS (SELECT * FROM views QUALIFY ts >= max(ts) OVER (ORDER BY seq) - 2000)
SELECT seq, mid, ts, {_BOUNCE_REASON} AS reason
FROM accepted WINDOW {_DEVICE_WINDOW} QUALIFY reason IS NOT NULL
"""

SEARCH_CLICK_PATTERN_SQL = f"""
WITH {_LOGS_CTE},
steps AS (
    SELECT *, coalesce(lead(ts) OVER trail - ts < 10000, false) AS in_time,
           lead(seq) OVER trail AS next_seq, lead(item) OVER trail AS next_item,
           lead(page_id) OVER trail AS next_page
    FROM views WINDOW {_DEVICE_WINDOW}
)
SELECT seq, mid, ts, item, if(in_time, 'match', 'timeout') AS outcome,
       if(in_time, next_seq, NULL) AS next_seq, if(in_time, next_item, NULL) AS next_item
FROM steps WHERE last_page_id = 'search' AND (NOT in_time OR next_page = 'good_detail')
"""

TRAFFIC_WINDOW_SQL = f"""
WITH {_VISITS_CTE}
SELECT {_WINDOW_BOUNDS}, vc, ch, ar, is_new,
       count(*) FILTER (is_first) AS uv_ct, count(*) FILTER (is_entry) AS sv_ct,
       count(*) AS pv_ct, CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum,
       count(reason) AS uj_ct
FROM visits GROUP BY ALL
"""

UV_BY_CHANNEL_SQL = f"""
WITH {_VISITS_CTE}
SELECT CAST(strftime(day, '%Y%m%d') AS INT) AS date_key, ch,
       count(*) FILTER (is_first) AS uv, count(reason) AS uj
FROM visits GROUP BY ALL
"""

KEYWORD_WINDOW_SQL = rf"""
WITH {_LOGS_CTE},
phrases AS (SELECT * FROM views WHERE last_page_id = 'search' AND item_type = 'keyword'),
han_words AS (
    SELECT DISTINCT word FROM keyword_dict WHERE regexp_full_match(word, '[\x{{4E00}}-\x{{9FFF}}]+')
),
positions AS (SELECT window_start, item, unnest(range(1, length(item) + 1)) AS pos FROM phrases),
tokens AS (
    SELECT window_start, lower(unnest(regexp_extract_all(item, '[A-Za-z0-9]+'))) AS keyword
    FROM phrases
    UNION ALL
    SELECT window_start, word FROM positions JOIN han_words
      ON substring(item, pos, 1) = substring(word, 1, 1)
     AND substring(item, pos, length(word)) = word
)
SELECT {_WINDOW_BOUNDS}, 'search' AS source, keyword, count(*) AS keyword_count FROM tokens GROUP BY ALL
"""

PAGE_UV_WINDOW_SQL = f"""
WITH {_LOGS_CTE},
firsts AS (
    SELECT * FROM views WHERE page_id IN ('home', 'good_detail')
    QUALIFY seq = min(seq) OVER (PARTITION BY mid, page_id, day)
)
SELECT {_WINDOW_BOUNDS}, count(*) FILTER (page_id = 'home') AS home_uv_ct,
       count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM firsts GROUP BY ALL
"""

LOGIN_WINDOW_SQL = f"""
WITH {_LOGS_CTE},
firsts AS (
    SELECT *, max(day) OVER (
        PARTITION BY uid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_day
    FROM views WHERE uid IS NOT NULL AND (is_entry OR last_page_id = 'login')
    QUALIFY seq = min(seq) OVER (PARTITION BY uid, day)
)
SELECT {_WINDOW_BOUNDS}, count(*) FILTER (day - latest_day >= 8) AS back_ct, count(*) AS uu_ct
FROM firsts GROUP BY ALL
"""

TRAFFIC_WAREHOUSE_DAILY_SQL = f"""
WITH windows AS (
    SELECT stt, pv_ct, sv_ct, uv_ct, if(is_new = '1', uv_ct, 0) AS new_uv_ct, uj_ct, dur_sum
    FROM ({TRAFFIC_WINDOW_SQL})
    UNION ALL BY NAME SELECT stt, home_uv_ct, good_detail_uv_ct FROM ({PAGE_UV_WINDOW_SQL})
    UNION ALL BY NAME SELECT stt, uu_ct, back_ct FROM ({LOGIN_WINDOW_SQL})
    UNION ALL BY NAME SELECT stt, keyword_count FROM ({KEYWORD_WINDOW_SQL})
)
SELECT left(stt, 10) AS date_id, CAST(coalesce(sum(COLUMNS(* EXCLUDE stt)), 0) AS BIGINT)
FROM windows GROUP BY date_id
"""

VISITOR_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {_LOGS_CTE},
links AS (SELECT DISTINCT mid, uid FROM logs),
reach(mid, other) AS (
    SELECT mid, mid FROM links
    UNION
    SELECT reach.mid, shared.mid
    FROM reach JOIN links ON links.mid = reach.other JOIN links shared ON shared.uid = links.uid
),
members AS (SELECT mid, min(other) AS group_id FROM reach GROUP BY mid),
sizes AS (
    SELECT group_id, count(DISTINCT mid) AS device_count, count(DISTINCT uid) AS user_count
    FROM members JOIN links USING (mid) GROUP BY group_id
)
SELECT mid, group_id, device_count, user_count FROM members JOIN sizes USING (group_id)
"""

# Ground truth for evaluating estimates and predictions.
LABELLED_PAGE_VIEWS_SQL = f"""
WITH {_VISITS_CTE}
SELECT seq, mid, ts, CAST(day AS VARCHAR) AS date_id, ch, page_id, during_time, is_entry,
       reason IS NOT NULL AS bounced
FROM visits
"""

VISIT_FUNNEL_SQL = f"""
WITH {_LOGS_CTE},
numbered AS (SELECT *, sum(is_entry::INT) OVER trail AS visit_no FROM views WINDOW {_DEVICE_WINDOW}),
paths AS (
    SELECT CAST(first(day ORDER BY ts, seq) AS VARCHAR) AS date_id,
           first(ch ORDER BY ts, seq) AS ch, count(*) AS pages,
           string_agg(
               list_position(['good_detail', 'cart', 'trade', 'payment'], page_id) ORDER BY ts, seq
           ) AS path
    FROM numbered GROUP BY mid, visit_no
)
SELECT date_id, ch, count(*) AS visit_ct, CAST(sum(pages) AS BIGINT) AS pv_ct,
       count(*) FILTER (path LIKE '%1%') AS detail_ct,
       count(*) FILTER (path LIKE '%1%2%') AS cart_ct,
       count(*) FILTER (path LIKE '%1%2%3%') AS trade_ct,
       count(*) FILTER (path LIKE '%1%2%3%4%') AS payment_ct
FROM paths GROUP BY ALL
"""

USER_RETENTION_SQL = f"""
WITH {_LOGS_CTE},
users AS (
    SELECT user_id, min(date_id) AS cohort_date FROM ({USER_REGISTER_FACT})
    WHERE user_id IS NOT NULL AND date_id IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM users GROUP BY 1),
days AS (
    SELECT cohort_date, day - CAST(cohort_date AS DATE) AS day_no, user_id
    FROM views JOIN users ON uid = user_id WHERE is_entry OR last_page_id = 'login'
    UNION ALL SELECT cohort_date, 0, NULL FROM sizes
)
SELECT cohort_date, day_no, cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS retention_rate
FROM days JOIN sizes USING (cohort_date) WHERE day_no >= 0 GROUP BY 1, 2, 3
"""
