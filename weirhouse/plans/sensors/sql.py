"""DuckDB reference queries used to independently verify the sensor results in tests."""

_READINGS = """
readings AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts,
           ts - (ts % 10 + 10) % 10 AS start10, ts - (ts % 5 + 5) % 5 AS start5
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
),
slides AS (SELECT *, unnest([start5, start5 - 5]) AS window_start FROM readings)
"""
_RUNNING_WINDOW = "so_far AS (PARTITION BY sensor_id ORDER BY seq)"
_COUNT_AND_SUM = "count(*) AS reading_count, CAST(sum(vc) AS BIGINT) AS vc_sum"


def _parse_integer_sql(expr: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS {data_type}), NULL)"


def _sessionize_sql(spans_query: str) -> str:
    """Build SQL to number sessions in rows with ``key``, ``seq``, ``opens`` and ``closes``."""
    return f"""
    SELECT *, sum(is_first) OVER (PARTITION BY key ORDER BY opens, seq) AS session_no
    FROM (
        SELECT *, if(opens <= max(closes) OVER earlier, 0, 1) AS is_first FROM ({spans_query})
        WINDOW earlier AS (
            PARTITION BY key ORDER BY opens, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    """


SENSOR_LINE_PARSE = f"""
WITH parsed AS (
    SELECT seq, string_split(rtrim(line, ','), ',') AS parts,
           {_parse_integer_sql("parts[2]", "BIGINT")} AS time, {_parse_integer_sql("parts[3]", "INT")} AS level,
           CASE WHEN len(parts) IS DISTINCT FROM 3 THEN 'bad_field_count'
                WHEN time IS NULL OR level IS NULL THEN 'bad_number' ELSE 'ok' END AS status
    FROM sensor_lines
)
SELECT seq, status, if(status = 'ok', parts[1], NULL) AS sensor_id,
       if(status = 'ok', time, NULL) AS ts, if(status = 'ok', level, NULL) AS vc
FROM parsed
"""

SENSOR_FILTER_MAP = """
SELECT seq, sensor_id, ts, CAST(vc AS BIGINT) + 1 AS vc_plus_one
FROM sensor_readings WHERE sensor_id = 's1'
"""

SENSOR_FLAT_MAP = """
SELECT seq, if(sensor_id = 's1', 0, 1) AS pos, CAST(vc AS VARCHAR) AS emitted
FROM sensor_readings WHERE sensor_id IN ('s1', 's2')
UNION ALL
SELECT seq, 0, CAST(ts AS VARCHAR) FROM sensor_readings WHERE sensor_id = 's2'
"""

SENSOR_SPLIT_ROUTES = """
SELECT if(sensor_id IN ('s1', 's2'), sensor_id, 'rest') AS route, seq, sensor_id, ts, vc
FROM sensor_readings
UNION ALL
SELECT if(vc % 2 = 0, 'even', 'odd'), seq, sensor_id, ts, vc
FROM sensor_readings WHERE vc IS NOT NULL
"""

SENSOR_FEED_UNION = """
SELECT 'reading' AS feed, sensor_id, ts, CAST(vc AS VARCHAR) AS level_text FROM sensor_readings
UNION ALL
SELECT 'check', sensor_id, ts, CAST(check_vc AS VARCHAR) FROM sensor_checks
"""

RATED_FLOWS = """
WITH segments AS (
    SELECT level, flow AS base,
           (lead(flow) OVER up - flow) / (lead(level) OVER up - level) AS slope,
           if(row_number() OVER up = 1, -2147483648, level) AS lowest
    FROM flow_ratings WHERE flow IS NOT NULL WINDOW up AS (ORDER BY level) QUALIFY slope IS NOT NULL
)
SELECT seq, sensor_id, ts, vc, if(vc IS NULL, NULL, greatest(base + slope * (vc - level), 0)) flow
FROM sensor_readings ASOF LEFT JOIN segments ON vc >= lowest
"""

RUNNING_SUM = f"""
WITH {_READINGS}
SELECT seq, sensor_id, CAST(sum(vc) OVER so_far AS BIGINT) AS vc_sum FROM readings WINDOW {_RUNNING_WINDOW}
"""

RUNNING_AVG = f"""
WITH {_READINGS}
SELECT seq, sensor_id, n AS reading_count, CAST(sum(vc) OVER so_far AS DOUBLE) / n AS vc_avg
FROM readings WINDOW {_RUNNING_WINDOW}
"""

RUNNING_MAX_BY = f"""
WITH {_READINGS},
peaks AS (
    SELECT *, max({{'vc': vc, 'earliness': -n, 'seq': seq, 'ts': ts}}) OVER so_far AS peak
    FROM readings WINDOW {_RUNNING_WINDOW}
)
SELECT seq, sensor_id, peak.seq AS max_seq, peak.ts AS max_ts, peak.vc AS max_vc FROM peaks
"""

RUNNING_TOP_K = f"""
WITH {_READINGS}
SELECT seq, sensor_id, max(vc, 3) OVER so_far AS top_values FROM readings WINDOW {_RUNNING_WINDOW}
"""

KEYED_REDUCE = f"""
WITH RECURSIVE {_READINGS},
fold(seq, sensor_id, n, smoothed) AS (
    SELECT seq, sensor_id, n, CAST(vc AS BIGINT) FROM readings WHERE n = 1
    UNION ALL
    SELECT r.seq, r.sensor_id, r.n, CAST(floor((smoothed + vc) / 2) AS BIGINT)
    FROM fold JOIN readings r ON r.sensor_id = fold.sensor_id AND r.n = fold.n + 1
)
SELECT seq, sensor_id, smoothed FROM fold
"""

JUMP_ALERTS = f"""
WITH {_READINGS}
SELECT seq, sensor_id, ts, vc, lag(vc, 1, 0) OVER so_far AS previous_vc
FROM readings WINDOW {_RUNNING_WINDOW} QUALIFY abs(CAST(vc AS BIGINT) - previous_vc) > 10
"""

VALUE_HISTOGRAM = f"""
WITH {_READINGS} SELECT sensor_id, vc, count(*) AS vc_count FROM readings GROUP BY ALL
"""

EXPIRING_HISTOGRAM = f"""
WITH {_READINGS},
writes AS (
    SELECT *, lead(seq) OVER entry AS next_seq,
           if(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER entry) < 5000000, 0, 1) AS resets
    FROM readings WINDOW entry AS (PARTITION BY sensor_id, vc ORDER BY seq)
),
runs AS (SELECT *, sum(resets) OVER (PARTITION BY sensor_id, vc ORDER BY seq) AS run FROM writes)
SELECT seq, sensor_id, vc,
       row_number() OVER (PARTITION BY sensor_id, vc, run ORDER BY seq) AS vc_count,
       (SELECT count(*) FROM writes w
        WHERE w.sensor_id = runs.sensor_id AND w.seq <= runs.seq
          AND coalesce(w.next_seq > runs.seq, true)
          AND w.arrived_at > runs.arrived_at - INTERVAL 5 SECOND) AS live_values
FROM runs
"""

TUMBLING_WINDOWS = f"""
WITH {_READINGS}
SELECT sensor_id, start10 AS window_start, start10 + 10 AS window_end, {_COUNT_AND_SUM},
       max(vc) AS vc_max
FROM readings GROUP BY ALL
"""

SLIDING_WINDOWS = f"""
WITH {_READINGS}
SELECT sensor_id, window_start, window_start + 10 AS window_end, {_COUNT_AND_SUM}
FROM slides GROUP BY ALL
"""

GAPPED_WINDOWS = f"""
WITH {_READINGS}
SELECT start10 AS window_start, start10 + 10 AS window_end, {_COUNT_AND_SUM}
FROM readings WHERE start10 % 60 = 0 GROUP BY ALL
"""

WINDOW_TOP_VALUES = f"""
WITH {_READINGS},
counts AS (
    SELECT window_start + 10 AS window_end, vc, count(*) AS vc_count FROM slides GROUP BY ALL
)
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY vc_count DESC, vc) AS INT) AS rank,
       vc, vc_count
FROM counts QUALIFY rank <= 2
"""

_FIXED_SPANS = "SELECT *, sensor_id AS key, ts AS opens, ts + 5 AS closes FROM readings"

SESSION_WINDOWS = f"""
WITH {_READINGS}
SELECT sensor_id, min(opens) AS session_start, max(closes) AS session_end, {_COUNT_AND_SUM}
FROM ({_sessionize_sql(_FIXED_SPANS)}) GROUP BY sensor_id, session_no
"""

_LEVEL_SPANS = """
SELECT *, sensor_id AS key, ts AS opens, ts + least(vc // 5, 60) AS closes
FROM readings WHERE vc >= 5
"""

DYNAMIC_SESSIONS = f"""
WITH {_READINGS}
SELECT sensor_id, min(opens) AS session_start, max(closes) AS session_end,
       count(*) AS reading_count
FROM ({_sessionize_sql(_LEVEL_SPANS)}) GROUP BY sensor_id, session_no
"""

_ARRIVAL_SPANS = """
SELECT seq, 0 AS key, epoch_us(arrived_at) // 1000 AS opens, opens + 10000 AS closes
FROM sensor_lines
"""

ARRIVAL_SESSIONS = f"""
SELECT min(opens) AS start_ms, max(closes) AS end_ms, count(*) AS record_count
FROM ({_sessionize_sql(_ARRIVAL_SPANS)}) GROUP BY session_no
"""

ARRIVAL_WINDOWS = """
SELECT window_start, window_start + 10 AS window_end, count(*) AS record_count,
       min(seq) AS first_seq, first(line ORDER BY seq) AS first_line
FROM (SELECT *, epoch_us(arrived_at) // 10000000 * 10 AS window_start FROM sensor_lines)
GROUP BY ALL
"""

COUNT_WINDOWS = f"""
WITH {_READINGS}
SELECT sensor_id, (n + 4) // 5 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM readings GROUP BY ALL HAVING count(*) = 5
"""

SLIDING_COUNT_WINDOWS = f"""
WITH {_READINGS}
SELECT sensor_id, min(seq) OVER recent AS first_seq, seq AS last_seq,
       count(*) OVER recent AS reading_count, CAST(sum(vc) OVER recent AS BIGINT) AS vc_sum
FROM readings WINDOW recent AS (PARTITION BY sensor_id ORDER BY seq ROWS 3 PRECEDING)
QUALIFY n % 2 = 0
"""

GLOBAL_COUNT_WINDOWS = f"""
WITH {_READINGS},
windows AS (
    SELECT row_number() OVER recent AS position, seq AS last_seq,
           count(*) OVER recent AS reading_count, CAST(sum(vc) OVER recent AS BIGINT) AS vc_sum
    FROM readings WINDOW recent AS (ORDER BY seq ROWS 4 PRECEDING)
)
SELECT step_size, position // step_size AS window_no, last_seq, reading_count, vc_sum
FROM (SELECT *, unnest([5, 2]) AS step_size FROM windows) WHERE position % step_size = 0
"""

LATE_ROW_SPLIT = f"""
WITH {_READINGS}
SELECT seq, sensor_id, ts, start10 + 10 AS window_end, high_ts,
       CASE WHEN high_ts >= window_end + 5 THEN 'late'
            WHEN high_ts >= window_end + 3 THEN 'grace' ELSE 'on_time' END AS status
FROM readings
"""

WINDOWS_WITH_LATENESS = f"""
SELECT sensor_id, window_end - 10 AS window_start, window_end, count(*) AS reading_count,
       count(*) FILTER (status = 'grace') AS grace_count
FROM ({LATE_ROW_SPLIT}) WHERE status <> 'late' GROUP BY ALL
"""

TIMER_ALERTS = f"""
WITH {_READINGS}
SELECT DISTINCT sensor_id, ts + 5 AS deadline
FROM readings WHERE deadline < (SELECT max(ts) - 3 FROM readings)
"""

SENSOR_INTERVAL_JOIN = """
SELECT r.seq AS reading_seq, c.seq AS check_seq, r.sensor_id, r.ts AS reading_ts,
       c.ts AS check_ts, vc, check_vc
FROM sensor_readings r JOIN sensor_checks c
  ON c.sensor_id = r.sensor_id AND c.ts BETWEEN r.ts - 2 AND r.ts + 2
"""

SENSOR_WINDOW_JOIN = """
SELECT r.seq AS reading_seq, c.seq AS check_seq, sensor_id, window_start, vc, check_vc
FROM (SELECT *, ts - (ts % 5 + 5) % 5 AS window_start FROM sensor_readings) r
JOIN (SELECT *, ts - (ts % 5 + 5) % 5 AS window_start FROM sensor_checks) c
USING (sensor_id, window_start)
"""

INTERVAL_JOIN_WITH_LATE = """
WITH judged AS (
    SELECT *, coalesce(ts < max(ts) FILTER (is_reading) OVER earlier
                       AND ts < max(ts) FILTER (NOT is_reading) OVER earlier, false) AS is_late
    FROM (
        SELECT *, true AS is_reading FROM sensor_readings
        UNION ALL SELECT *, false FROM sensor_checks
    )
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT 'match' AS kind, r.seq AS reading_seq, c.seq AS check_seq, r.sensor_id,
       r.ts AS reading_ts, c.ts AS check_ts
FROM judged r JOIN judged c ON c.sensor_id = r.sensor_id AND c.ts BETWEEN r.ts - 2 AND r.ts + 2
WHERE r.is_reading AND NOT c.is_reading AND NOT r.is_late AND NOT c.is_late
UNION ALL
SELECT 'late_reading', seq, NULL, sensor_id, ts, NULL FROM judged WHERE is_late AND is_reading
UNION ALL
SELECT 'late_check', NULL, seq, sensor_id, NULL, ts FROM judged WHERE is_late AND NOT is_reading
"""

THRESHOLD_ALERTS = f"""
WITH {_READINGS},
settings AS (
    SELECT arrived_at, {_parse_integer_sql("line", "INT")} AS level FROM sensor_thresholds
    WHERE level IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY arrived_at)
)
SELECT seq, sensor_id, ts, vc, coalesce(level, 0) AS threshold
FROM readings ASOF LEFT JOIN settings USING (arrived_at) WHERE vc > threshold
"""

CLOSED_SENSOR_WINDOWS = f"""
WITH {_READINGS}
SELECT sensor_id, start10 AS window_start, start10 + 10 AS window_end, {_COUNT_AND_SUM}
FROM readings
WHERE coalesce(high_ts < window_end + 3, true) AND window_end <= (SELECT max(ts) - 3 FROM readings)
GROUP BY ALL
"""
