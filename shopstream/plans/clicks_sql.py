"""Reference SQL (DuckDB dialect) for the click jobs, used as tests of them.

Each constant computes the same result as the job of the same name in
:mod:`shopstream.plans.clicks` over views named after the input tables
(``click_log``, ``user_history``, ``metric_totals``, ``collector_requests``).
Where possible the SQL takes a different route than the Spark job: visitor
flags pair each click with the previous one through ``row_number`` and a self
join instead of ``lag``, and reports count per dimension directly.
"""

from shopstream.plans.mirror_sql import ORDER_DECODE_SQL

# Landed click rows with the envelope parsed and the reject reason, if any.
PARSED_CLICKS_CTE = r"""
landed AS (
  SELECT msg_seq AS seq, topic_partition, topic_offset, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM click_log),
env AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(j, '$.timestamp'), '') NOT IN ('UBIGINT', 'BIGINT') THEN 'no_timestamp'
         WHEN abs((j->>'$.timestamp')::HUGEINT) > 9223372036854775 THEN 'no_timestamp'
         WHEN coalesce(json_type(j, '$.message'), '') <> 'VARCHAR' THEN 'bad_message'
    END AS env_reason,
    CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT'
              AND json_type(j, '$.message') = 'VARCHAR' THEN j->>'$.message' END AS m
  FROM landed),
inner_msg AS (
  SELECT *, CASE WHEN m IS NOT NULL AND json_valid(m) THEN m::JSON END AS mj FROM env),
parsed AS (
  SELECT *,
    coalesce(env_reason,
             CASE WHEN mj IS NULL OR json_type(mj) <> 'OBJECT' THEN 'bad_message' END) AS reason
  FROM inner_msg)
"""

# Valid clicks: one row per valid landed row, the twelve fields as text.
CLICKS_CTE = PARSED_CLICKS_CTE + r""",
clicks AS (
  SELECT seq, topic_partition,
    coalesce(try_cast(j->>'$.count' AS BIGINT), 1) AS hits,
    epoch_ms((j->>'$.timestamp')::BIGINT) AS event_time,
    mj->>'$.browserType' AS browser, mj->>'$.categoryID' AS category_id,
    mj->>'$.channelID' AS channel_id, mj->>'$.city' AS city,
    mj->>'$.country' AS country, mj->>'$.entryTime' AS entry_time,
    mj->>'$.leaveTime' AS leave_time, mj->>'$.network' AS network,
    mj->>'$.produceID' AS product_id, mj->>'$.province' AS province,
    mj->>'$.source' AS source, mj->>'$.userID' AS user_id
  FROM parsed WHERE reason IS NULL),
wide AS (
  SELECT *,
    coalesce(country, 'null') || coalesce(province, 'null') || coalesce(city, 'null') AS area,
    strftime(event_time, '%Y%m%d%H') AS hour, strftime(event_time, '%Y%m%d') AS day,
    strftime(event_time, '%Y%m') AS month,
    (user_id IS NULL OR regexp_matches(user_id, '^\s*$')) AS blank
  FROM clicks)
"""

CLICK_DECODE_SQL = "WITH " + CLICKS_CTE + r"""
SELECT seq, hits, event_time, browser, category_id, channel_id, city, country, entry_time,
       leave_time, network, product_id, province, source, user_id FROM clicks
"""

CLICK_REJECTS_SQL = "WITH " + PARSED_CLICKS_CTE + r"""
SELECT seq, topic_partition, topic_offset, value, reason FROM parsed WHERE reason IS NOT NULL
"""

CLICK_REPLAY_DEDUP_SQL = r"""
SELECT DISTINCT ON (msg_seq) msg_seq, topic_partition, topic_offset, landed_at, value
FROM click_log
"""

CLICK_TOPIC_READ_SQL = r"""
SELECT msg_seq AS seq, topic_partition, topic_offset, landed_at, value FROM click_log
"""

CLICK_WIDEN_SQL = "WITH " + CLICKS_CTE + r"""
SELECT seq, hits, event_time, channel_id, user_id, browser, network, area, hour, day, month
FROM wide
"""


def _flags_cte(order: str, with_history: bool) -> str:
    """Flags by pairing each click with the previous one of its visitor."""
    history = ""
    prev_hist = "NULL"
    if with_history:
        history = r""",
stored AS (
  SELECT row_key, last_visited_time::BIGINT AS hist_ms FROM user_history
  WHERE regexp_matches(last_visited_time, '^-?[0-9]{1,18}$')
    AND NOT regexp_matches(coalesce(user_id, ''), '^\s*$'))"""
        prev_hist = "epoch_ms(s.hist_ms)"
    return CLICKS_CTE + history + rf""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, channel_id ORDER BY {order}) AS rn
  FROM wide WHERE NOT blank),
paired AS (
  SELECT a.*,
    CASE WHEN a.rn = 1 THEN {prev_hist if with_history else "NULL"} ELSE b.event_time END AS prev
  FROM numbered a
  LEFT JOIN numbered b
    ON a.user_id = b.user_id AND a.channel_id IS NOT DISTINCT FROM b.channel_id AND b.rn = a.rn - 1
  {"LEFT JOIN stored s ON s.row_key = a.user_id || ':' || a.channel_id" if with_history else ""}),
flagged AS (
  SELECT seq, hits, event_time, user_id, channel_id, browser, network, area, hour, day, month,
    CASE WHEN prev IS NULL THEN 1 ELSE 0 END AS is_new,
    CASE WHEN prev IS NULL OR hour > strftime(prev, '%Y%m%d%H') THEN 1 ELSE 0 END AS is_hour_new,
    CASE WHEN prev IS NULL OR day > strftime(prev, '%Y%m%d') THEN 1 ELSE 0 END AS is_day_new,
    CASE WHEN prev IS NULL OR month > strftime(prev, '%Y%m') THEN 1 ELSE 0 END AS is_month_new
  FROM paired
  UNION ALL
  SELECT seq, hits, event_time, user_id, channel_id, browser, network, area, hour, day, month,
         1, 1, 1, 1
  FROM wide WHERE blank)
"""


_FLAG_SELECT = r"""
SELECT seq, user_id, channel_id, event_time, is_new, is_hour_new, is_day_new, is_month_new
FROM flagged
"""

VISITOR_FLAGS_SQL = "WITH " + _flags_cte("seq", False) + _FLAG_SELECT
VISITOR_FLAGS_EVENT_TIME_SQL = "WITH " + _flags_cte("event_time, seq", False) + _FLAG_SELECT
VISITOR_FLAGS_WITH_HISTORY_SQL = "WITH " + _flags_cte("seq", True) + _FLAG_SELECT

HISTORY_LOOKUP_SQL = "WITH " + CLICKS_CTE + r"""
SELECT c.seq, c.user_id, c.channel_id, coalesce(h.last_visited_time, '') AS last_visited_time
FROM clicks c LEFT JOIN user_history h ON h.row_key = c.user_id || ':' || c.channel_id
"""

_LAST_VISITS = r""",
last_visits AS (
  SELECT user_id || ':' || channel_id AS row_key, user_id, channel_id,
         epoch_ms(arg_max(event_time, seq)) AS last_visited_ms
  FROM wide WHERE NOT blank AND channel_id IS NOT NULL
  GROUP BY user_id, channel_id)
"""

VISITOR_HISTORY_SQL = "WITH " + CLICKS_CTE + _LAST_VISITS + r"""
SELECT row_key, user_id, channel_id, last_visited_ms FROM last_visits
"""

USER_HISTORY_REFRESH_SQL = "WITH " + CLICKS_CTE + _LAST_VISITS + r"""
SELECT coalesce(n.row_key, h.row_key) AS row_key,
  CASE WHEN n.row_key IS NOT NULL THEN n.user_id ELSE h.user_id END AS user_id,
  CASE WHEN n.row_key IS NOT NULL THEN n.channel_id ELSE h.channel_id END AS channel_id,
  CASE WHEN n.row_key IS NOT NULL THEN n.last_visited_ms::VARCHAR ELSE h.last_visited_time END
    AS last_visited_time
FROM user_history h FULL JOIN last_visits n ON h.row_key = n.row_key
"""

CHANNEL_HITS_SQL = "WITH " + CLICKS_CTE + r"""
SELECT channel_id, sum(hits)::BIGINT AS visited FROM clicks GROUP BY channel_id
"""


def _report_sql(flags_cte: str, dims: list[str], measures: list[str],
                hourly_old_only: bool = False) -> str:
    keys = ", ".join(["channel_id", *dims])
    old = "count_if(is_new = 0 AND first = 1)::BIGINT"
    if hourly_old_only:
        old = f"CASE WHEN grain = 'hour' THEN {old} ELSE 0 END"
    exprs = {
        "pv": "sum(hits)::BIGINT AS pv",
        "uv": "sum(first)::BIGINT AS uv",
        "new_count": "sum(is_new)::BIGINT AS new_count",
        "old_count": f"{old} AS old_count",
    }
    return "WITH " + flags_cte + rf""",
by_grain AS (
  SELECT {keys}, hits, is_new, 'hour' AS grain, hour AS period, is_hour_new AS first FROM flagged
  UNION ALL
  SELECT {keys}, hits, is_new, 'day', day, is_day_new FROM flagged
  UNION ALL
  SELECT {keys}, hits, is_new, 'month', month, is_month_new FROM flagged)
SELECT {keys}, grain, period, {", ".join(exprs[m] for m in measures)}
FROM by_grain GROUP BY {keys}, grain, period
"""


_ARRIVAL = _flags_cte("seq", False)
_FOUR = ["pv", "uv", "new_count", "old_count"]

CHANNEL_PV_UV_SQL = _report_sql(_ARRIVAL, [], ["pv", "uv"])
CHANNEL_FRESHNESS_SQL = _report_sql(_ARRIVAL, [], ["new_count", "old_count"])
CHANNEL_FRESHNESS_HOURLY_OLD_SQL = _report_sql(_ARRIVAL, [], ["new_count", "old_count"], True)
CHANNEL_AREA_SQL = _report_sql(_ARRIVAL, ["area"], _FOUR)
CHANNEL_NETWORK_SQL = _report_sql(_ARRIVAL, ["network"], _FOUR)
CHANNEL_BROWSER_SQL = _report_sql(_ARRIVAL, ["browser"], _FOUR)
CHANNEL_BROWSER_EVENT_TIME_SQL = _report_sql(_flags_cte("event_time, seq", False), ["browser"], _FOUR)

_HISTORY = _flags_cte("seq", True)

_ALL_REPORTS = r""",
by_grain AS (
  SELECT channel_id, area, network, browser, hits, is_new, 'hour' AS grain, hour AS period,
         is_hour_new AS first FROM flagged
  UNION ALL
  SELECT channel_id, area, network, browser, hits, is_new, 'day', day, is_day_new FROM flagged
  UNION ALL
  SELECT channel_id, area, network, browser, hits, is_new, 'month', month, is_month_new
  FROM flagged),
by_dim AS (
  SELECT 'channel_area' AS report, channel_id, area AS dimension, grain, period, hits, is_new, first
  FROM by_grain
  UNION ALL
  SELECT 'channel_network', channel_id, network, grain, period, hits, is_new, first FROM by_grain
  UNION ALL
  SELECT 'channel_browser', channel_id, browser, grain, period, hits, is_new, first FROM by_grain
  UNION ALL
  SELECT 'channel_pvuv', channel_id, NULL, grain, period, hits, is_new, first FROM by_grain
  UNION ALL
  SELECT 'channel_freshness', channel_id, NULL, grain, period, hits, is_new, first FROM by_grain),
agg AS (
  SELECT report, channel_id, period, dimension, grain,
    sum(hits)::BIGINT AS pv, sum(first)::BIGINT AS uv, sum(is_new)::BIGINT AS new_count,
    count_if(is_new = 0 AND first = 1)::BIGINT AS old_count
  FROM by_dim GROUP BY report, channel_id, period, dimension, grain)
SELECT 'channel_realhot' AS report, channel_id, NULL::VARCHAR AS period, NULL::VARCHAR AS dimension,
       NULL::VARCHAR AS grain, sum(hits)::BIGINT AS visited, NULL::BIGINT AS pv, NULL::BIGINT AS uv,
       NULL::BIGINT AS new_count, NULL::BIGINT AS old_count
FROM flagged GROUP BY channel_id
UNION ALL
SELECT report, channel_id, period, dimension, grain, NULL,
  CASE WHEN report <> 'channel_freshness' THEN pv END,
  CASE WHEN report <> 'channel_freshness' THEN uv END,
  CASE WHEN report <> 'channel_pvuv' THEN new_count END,
  CASE WHEN report <> 'channel_pvuv' THEN old_count END
FROM agg
"""

CLICK_METRICS_BACKFILL_SQL = "WITH " + _HISTORY + _ALL_REPORTS
CLICK_METRICS_EVENT_TIME_SQL = "WITH " + _flags_cte("event_time, seq", False) + _ALL_REPORTS

METRIC_TOTALS_ACCUMULATE_SQL = "WITH new_rows AS (" + CLICK_METRICS_BACKFILL_SQL + r"""),
stored AS (
  SELECT report, channel_id, period, dimension,
    CASE WHEN report = 'channel_realhot' THEN coalesce(try_cast(trim(visited) AS BIGINT), 0) END AS visited,
    CASE WHEN report NOT IN ('channel_realhot', 'channel_freshness')
         THEN coalesce(try_cast(trim(pv) AS BIGINT), 0) END AS pv,
    CASE WHEN report NOT IN ('channel_realhot', 'channel_freshness')
         THEN coalesce(try_cast(trim(uv) AS BIGINT), 0) END AS uv,
    CASE WHEN report NOT IN ('channel_realhot', 'channel_pvuv')
         THEN coalesce(try_cast(trim(new_count) AS BIGINT), 0) END AS new_count,
    CASE WHEN report NOT IN ('channel_realhot', 'channel_pvuv')
         THEN coalesce(try_cast(trim(old_count) AS BIGINT), 0) END AS old_count
  FROM metric_totals),
both_sides AS (
  SELECT report, channel_id, period, dimension, visited, pv, uv, new_count, old_count FROM stored
  UNION ALL
  SELECT report, channel_id, period, dimension, visited, pv, uv, new_count, old_count FROM new_rows)
SELECT report, channel_id, period, dimension,
  sum(visited)::BIGINT AS visited, sum(pv)::BIGINT AS pv, sum(uv)::BIGINT AS uv,
  sum(new_count)::BIGINT AS new_count, sum(old_count)::BIGINT AS old_count
FROM both_sides GROUP BY report, channel_id, period, dimension
"""

LATE_RESTAMP_SQL = "WITH " + CLICKS_CTE + r"""
SELECT seq, topic_partition, event_time,
  max(event_time) OVER (PARTITION BY topic_partition ORDER BY seq
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS window_time
FROM clicks
"""

WINDOW_CHANNEL_HITS_SQL = "WITH " + CLICKS_CTE + r""",
stamped AS (
  SELECT channel_id, hits,
    max(event_time) OVER (PARTITION BY topic_partition ORDER BY seq
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS window_time
  FROM clicks),
windowed AS (
  SELECT channel_id, hits,
    epoch_ms((epoch_ms(window_time) // 3000) * 3000) AS window_start FROM stamped)
SELECT channel_id, window_start, window_start + INTERVAL 3 SECOND AS window_end,
       sum(hits)::BIGINT AS hits
FROM windowed GROUP BY channel_id, window_start
"""

# Every report of one click is a row here; windows then group the rows of the full reports.
WINDOW_REPORT_DELTAS_SQL = "WITH " + _HISTORY + r""",
stamps AS (
  SELECT DISTINCT seq, epoch_ms((epoch_ms(window_time) // 3000) * 3000) AS window_start
  FROM (SELECT seq, max(event_time) OVER (PARTITION BY topic_partition ORDER BY seq
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS window_time
        FROM clicks)),
stamped AS (SELECT f.*, s.window_start FROM flagged f JOIN stamps s USING (seq)),
by_grain AS (
  SELECT *, 'hour' AS grain, hour AS period, is_hour_new AS first FROM stamped
  UNION ALL SELECT *, 'day', day, is_day_new FROM stamped
  UNION ALL SELECT *, 'month', month, is_month_new FROM stamped),
by_report AS (
  SELECT *, 'channel_area' AS report, area AS dimension FROM by_grain
  UNION ALL SELECT *, 'channel_network', network FROM by_grain
  UNION ALL SELECT *, 'channel_browser', browser FROM by_grain
  UNION ALL SELECT *, 'channel_pvuv', NULL FROM by_grain
  UNION ALL SELECT *, 'channel_freshness', NULL FROM by_grain
  UNION ALL SELECT *, NULL, NULL, NULL, 'channel_realhot', NULL FROM stamped)
SELECT report, channel_id, period, dimension, grain, window_start, window_start + INTERVAL 3 SECOND AS window_end,
  CASE WHEN report = 'channel_realhot' THEN sum(hits)::BIGINT END AS visited,
  CASE WHEN report NOT IN ('channel_realhot', 'channel_freshness') THEN sum(hits)::BIGINT END AS pv,
  CASE WHEN report NOT IN ('channel_realhot', 'channel_freshness') THEN sum(first)::BIGINT END AS uv,
  CASE WHEN report NOT IN ('channel_realhot', 'channel_pvuv') THEN sum(is_new)::BIGINT END AS new_count,
  CASE WHEN report NOT IN ('channel_realhot', 'channel_pvuv')
       THEN count_if(is_new = 0 AND first = 1)::BIGINT END AS old_count
FROM by_report GROUP BY report, channel_id, period, dimension, grain, window_start
"""

COLLECTOR_TO_CLICK_TOPIC_SQL = r"""
SELECT request_id,
  json_object('count', 1, 'message', body,
              'timestamp', epoch_ms(received_at::TIMESTAMP)) AS value
FROM collector_requests WHERE body IS NOT NULL AND length(body) > 0
"""

VISITOR_RETENTION_SQL = "WITH " + CLICKS_CTE + r""",
seen AS (
  SELECT DISTINCT channel_id, user_id, unnest(['day', 'month']) AS grain, unnest([day, month]) AS period
  FROM wide WHERE NOT blank),
born AS (SELECT *, min(period) OVER (PARTITION BY channel_id, user_id, grain) AS cohort FROM seen),
returned AS (SELECT channel_id, grain, cohort, period, count(*) AS visitors FROM born GROUP BY ALL)
SELECT *, first_value(visitors) OVER (PARTITION BY channel_id, grain, cohort ORDER BY period) AS cohort_size
FROM returned
"""

ORDER_ATTRIBUTION_SQL = "WITH " + CLICKS_CTE + r""",
paid AS (""" + ORDER_DECODE_SQL + r"""),
seen AS MATERIALIZED (
  SELECT user_id, event_time, arg_max({'s': source, 'c': channel_id}, seq) AS click
  FROM wide WHERE NOT blank GROUP BY user_id, event_time),
credited AS (
  SELECT p.*, w.click.s AS source, w.click.c AS channel_id
  FROM paid p ASOF LEFT JOIN seen w ON p.user_id = w.user_id AND p.pay_time >= w.event_time)
SELECT source, channel_id, grain, period, sum(pay_amount)::DECIMAL(18,2) AS total_money, count(*) AS total_count
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain, unnest([day, month, year]) AS period FROM credited)
GROUP BY source, channel_id, grain, period
"""
