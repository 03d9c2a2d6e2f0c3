"""Reference SQL (DuckDB dialect) for the mirroring and payment jobs.

Each constant computes the same result as the job of the same name in
:mod:`shopstream.plans.mirror` over views named after the input tables
(``change_log``, ``mirror_rows``, ``binlog_entries``).  The mirror state is
formulated differently from the Spark job: every cell write is ranked with
``row_number`` and compared with the row's last delete position column by
column.
"""

# Landed change rows with the reject reason, if any.
PARSED_CHANGES_CTE = r"""
landed AS (
  SELECT msg_seq AS seq, topic_partition, topic_offset, msg_key, value,
         CASE WHEN json_valid(value) THEN value::JSON END AS j,
         row_number() OVER () AS landed_row
  FROM change_log),
parsed AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(j, '$.dbName'), '') <> 'VARCHAR'
        OR coalesce(json_type(j, '$.tableName'), '') <> 'VARCHAR'
        OR coalesce(json_type(j, '$.logFileName'), '') <> 'VARCHAR'
        OR NOT regexp_matches(j->>'$.logFileName', '[0-9]+$')
        OR coalesce(json_type(j, '$.logFileOffset'), '') NOT IN ('UBIGINT', 'BIGINT')
        THEN 'bad_header'
      WHEN coalesce(json_type(j, '$.eventType'), '') <> 'VARCHAR'
        OR (j->>'$.eventType') NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_event_type'
      WHEN coalesce(json_type(j, '$.columnValueList'), '') <> 'ARRAY'
        OR json_array_length(j, '$.columnValueList') = 0 THEN 'no_columns'
      WHEN coalesce(json_type(j, '$.columnValueList[0].columnValue'), 'NULL') = 'NULL'
        THEN 'no_key'
    END AS reason
  FROM landed)
"""

# Valid change events and their column lists.
CHANGES_CTE = PARSED_CHANGES_CTE + r""",
events AS (
  SELECT seq, landed_row, j->>'$.logFileName' AS log_file,
    regexp_extract(j->>'$.logFileName', '([0-9]+)$', 1)::BIGINT AS file_no,
    (j->>'$.logFileOffset')::BIGINT AS log_offset,
    j->>'$.dbName' AS db_name, j->>'$.tableName' AS table_name,
    j->>'$.eventType' AS event_type,
    try_cast(j->>'$.emptyCount' AS BIGINT) AS empty_count,
    try_cast(j->>'$.timestamp' AS BIGINT) AS execute_ms,
    json_extract(j, '$.columnValueList') AS cl
  FROM parsed WHERE reason IS NULL),
cols AS (
  SELECT e.*, i AS position,
    json_extract(cl, '$[' || i || ']')->>'columnName' AS column_name,
    json_extract(cl, '$[' || i || ']')->>'columnValue' AS column_value,
    coalesce(json_extract(cl, '$[' || i || ']')->>'isValid' = 'true', false) AS changed
  FROM events e, range(json_array_length(cl)::BIGINT) t(i))
"""

CHANGE_DECODE_SQL = "WITH " + CHANGES_CTE + r"""
SELECT seq, log_file, file_no, log_offset, db_name, table_name, event_type, empty_count, execute_ms,
  list(struct_pack(name := column_name, value := column_value, changed := changed)
       ORDER BY position) AS columns
FROM cols
GROUP BY landed_row, seq, log_file, file_no, log_offset, db_name, table_name, event_type,
         empty_count, execute_ms
"""

CHANGE_REJECTS_SQL = "WITH " + PARSED_CHANGES_CTE + r"""
SELECT seq, value, reason FROM parsed WHERE reason IS NOT NULL
"""

CHANGE_TOPIC_READ_SQL = r"""
SELECT msg_seq AS seq, topic_partition, topic_offset, msg_key AS key, value FROM change_log
"""

MUTATIONS_CTE = CHANGES_CTE + r""",
keyed AS (
  SELECT c.*, 'mysql.' || db_name || '.' || table_name AS full_table,
    json_extract(cl, '$[0]')->>'columnValue' AS row_key
  FROM cols c),
mutations AS (
  SELECT seq, file_no, log_offset, 'PUT' AS op, full_table AS table_name, row_key, column_name,
         column_value AS value, position::INTEGER AS position
  FROM keyed WHERE event_type = 'INSERT' OR (event_type = 'UPDATE' AND changed)
  UNION ALL
  SELECT seq, file_no, log_offset, 'DELETE', full_table, row_key, '', '', 0
  FROM keyed WHERE event_type = 'DELETE' AND position = 0)
"""

CHANGE_MUTATIONS_SQL = "WITH " + MUTATIONS_CTE + r"""
SELECT seq, file_no, log_offset, op, table_name, row_key, column_name, value, position
FROM mutations
"""


def _state_sql(with_base: bool) -> str:
    base = ""
    if with_base:
        base = r"""
  UNION ALL
  SELECT -1, -1, -1, 'PUT', table_name, row_key, e.key, e.value, 0
  FROM mirror_rows, unnest(map_entries(cells)) t(e)"""
    return "WITH " + MUTATIONS_CTE + r""",
all_writes AS (
  SELECT seq, file_no, log_offset, op, table_name, row_key, column_name, value, position
  FROM mutations""" + base + r"""),
last_delete AS (
  SELECT table_name, row_key, file_no AS df, log_offset AS dlo, seq AS ds, position AS dp,
    row_number() OVER (PARTITION BY table_name, row_key
                       ORDER BY file_no DESC, log_offset DESC, seq DESC, position DESC) AS rn
  FROM all_writes WHERE op = 'DELETE'),
ranked AS (
  SELECT w.table_name, w.row_key, w.column_name, w.value,
    row_number() OVER (PARTITION BY w.table_name, w.row_key, w.column_name
                       ORDER BY w.file_no DESC, w.log_offset DESC, w.seq DESC, w.position DESC) AS rn
  FROM all_writes w
  LEFT JOIN last_delete d
    ON d.rn = 1 AND d.table_name = w.table_name AND d.row_key IS NOT DISTINCT FROM w.row_key
  WHERE w.op = 'PUT' AND w.value IS NOT NULL
    AND (d.df IS NULL
         OR w.file_no > d.df
         OR (w.file_no = d.df AND w.log_offset > d.dlo)
         OR (w.file_no = d.df AND w.log_offset = d.dlo AND w.seq > d.ds)
         OR (w.file_no = d.df AND w.log_offset = d.dlo AND w.seq = d.ds AND w.position > d.dp)))
SELECT table_name, row_key, map_from_entries(list((column_name, value))) AS cells
FROM ranked WHERE rn = 1
GROUP BY table_name, row_key
"""


MIRROR_SNAPSHOT_SQL = _state_sql(False)
MIRROR_MERGE_BASE_SQL = _state_sql(True)

# Each cell's value after each event of its row, by the last write since the last
# delete; events after which the cells differ from before begin or end a version.
MIRROR_ROW_HISTORY_SQL = "WITH " + MUTATIONS_CTE + r""",
steps AS (
  SELECT DISTINCT full_table AS table_name, row_key, file_no, log_offset, seq, execute_ms, event_type = 'DELETE' AS deletes
  FROM keyed
  UNION ALL
  SELECT table_name, row_key, NULL, NULL, NULL, NULL, false FROM mirror_rows),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key
                               ORDER BY file_no NULLS FIRST, log_offset NULLS FIRST, seq NULLS FIRST) AS step
  FROM steps),
erased AS (
  SELECT *, max(CASE WHEN deletes THEN step ELSE 0 END) OVER (PARTITION BY table_name, row_key ORDER BY step) AS since
  FROM numbered),
writes AS (
  SELECT n.table_name, n.row_key, n.step, m.column_name, max_by(m.value, m.position) AS value
  FROM mutations m JOIN numbered n USING (table_name, row_key, file_no, log_offset, seq)
  WHERE m.op = 'PUT' AND m.value IS NOT NULL AND m.column_name IS NOT NULL
  GROUP BY ALL
  UNION ALL
  SELECT table_name, row_key, 1, e.key, e.value FROM mirror_rows, unnest(map_entries(cells)) t(e)),
cells AS (
  SELECT e.table_name, e.row_key, e.step, w.column_name, max_by(w.value, w.step) AS value
  FROM erased e JOIN writes w
    ON w.table_name = e.table_name AND w.row_key = e.row_key AND w.step <= e.step AND w.step > e.since
  GROUP BY ALL),
states AS (
  SELECT e.*, s.cells, lag(s.cells) OVER (PARTITION BY e.table_name, e.row_key ORDER BY e.step) AS before
  FROM erased e LEFT JOIN (
    SELECT table_name, row_key, step, map_from_entries(list((column_name, value) ORDER BY column_name)) AS cells
    FROM cells GROUP BY ALL) s USING (table_name, row_key, step)),
changed AS (
  SELECT *, lead(file_no) OVER later AS to_file_no, lead(log_offset) OVER later AS to_log_offset,
    lead(execute_ms) OVER later AS to_ms
  FROM states WHERE cells IS DISTINCT FROM before
  WINDOW later AS (PARTITION BY table_name, row_key ORDER BY step))
SELECT table_name, row_key, row_number() OVER (PARTITION BY table_name, row_key ORDER BY step) AS version,
  file_no AS from_file_no, log_offset AS from_log_offset, execute_ms AS from_ms,
  to_file_no, to_log_offset, to_ms, cells
FROM changed WHERE cells IS NOT NULL
"""

MIRROR_TABLE_SCAN_SQL = r"""
SELECT row_key, to_json(cells)::VARCHAR AS json FROM mirror_rows
WHERE table_name = 'mysql.mall.orders'
"""

BINLOG_TO_CHANGE_TOPIC_SQL = r"""
WITH rowdata AS (
  SELECT log_file, log_offset, event_type, db_name, table_name, execute_ms, poll_number,
         r.i - 1 AS row_index, rows[r.i] AS row
  FROM binlog_entries, range(1, len(rows) + 1) r(i)
  WHERE entry_type = 'ROWDATA'),
imaged AS (
  SELECT *, CASE WHEN event_type = 'DELETE' THEN row.before ELSE row.after END AS image
  FROM rowdata)
SELECT log_file, log_offset, row_index::INTEGER AS row_index,
  db_name || '.' || table_name || ':' || coalesce(image[1].value, '') AS msg_key,
  json_object(
    'logFileName', log_file, 'logFileOffset', log_offset, 'dbName', db_name,
    'tableName', table_name, 'eventType', event_type, 'emptyCount', poll_number,
    'timestamp', execute_ms,
    'columnValueList', coalesce(
      (SELECT json_group_array(json_object('columnName', c.name, 'columnValue', c.value,
                                           'isValid', c.updated))
       FROM (SELECT unnest(image) AS c)), '[]'::JSON))::VARCHAR AS value
FROM imaged
"""

_ORDERS_CTE = r"""
orders AS (
  SELECT row_key, cells['orderId'] AS order_id, cells['userId'] AS user_id,
    cells['merchantId'] AS merchant_id, cells['commodityId'] AS commodity_id,
    cells['activityNum'] AS activity_num, cells['payMethod'] AS pay_method,
    cells['createTime'] AS create_time,
    CASE WHEN regexp_matches(cells['payTime'], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(cells['payTime'], '%Y-%m-%d %H:%M:%S') END AS pay_time,
    try_cast(trim(cells['orderAmount']) AS DECIMAL(38,18))::DECIMAL(18,2) AS order_amount,
    try_cast(trim(cells['payAmount']) AS DECIMAL(38,18))::DECIMAL(18,2) AS pay_amount,
    try_cast(trim(cells['benefitAmount']) AS DECIMAL(38,18))::DECIMAL(18,2) AS benefit_amount,
    try_cast(trim(cells['voucherAmount']) AS DECIMAL(38,18))::DECIMAL(18,2) AS voucher_amount
  FROM source_rows WHERE table_name = 'mysql.mall.orders'),
valid_orders AS (
  SELECT *, strftime(pay_time, '%Y%m%d') AS day, strftime(pay_time, '%Y%m') AS month,
         strftime(pay_time, '%Y') AS year
  FROM orders WHERE pay_time IS NOT NULL AND pay_amount IS NOT NULL)
"""

_PAYMENTS_SELECT = r"""
SELECT pay_method, grain, period, sum(pay_amount)::DECIMAL(18,2) AS total_money,
       count(*)::BIGINT AS total_count
FROM (SELECT pay_method, pay_amount, 'day' AS grain, day AS period FROM valid_orders
      UNION ALL SELECT pay_method, pay_amount, 'month', month FROM valid_orders
      UNION ALL SELECT pay_method, pay_amount, 'year', year FROM valid_orders)
GROUP BY pay_method, grain, period
"""

ORDER_DECODE_SQL = "WITH source_rows AS (SELECT * FROM mirror_rows)," + _ORDERS_CTE + r"""
SELECT row_key, order_id, user_id, merchant_id, commodity_id, activity_num, pay_method,
  create_time, pay_time, order_amount, pay_amount, benefit_amount, voucher_amount, day, month, year
FROM valid_orders
"""

ORDER_REJECTS_SQL = "WITH source_rows AS (SELECT * FROM mirror_rows)," + _ORDERS_CTE + r"""
SELECT row_key, CASE WHEN pay_time IS NULL THEN 'bad_pay_time' ELSE 'bad_pay_amount' END AS reason
FROM orders WHERE pay_time IS NULL OR pay_amount IS NULL
"""

PAYMENT_REPORT_SQL = ("WITH source_rows AS (SELECT * FROM mirror_rows)," + _ORDERS_CTE
                      + _PAYMENTS_SELECT)

CHANGE_TO_PAYMENT_REPORT_SQL = (
    "WITH source_rows AS (" + MIRROR_MERGE_BASE_SQL + ")," + _ORDERS_CTE + _PAYMENTS_SELECT)

# Captured entries encoded as change messages (row place as arrival order),
# then applied from empty tables by the snapshot rules.
BINLOG_MIRROR_SNAPSHOT_SQL = (
    "WITH change_log AS (SELECT row_index::BIGINT AS msg_seq, 0 AS topic_partition, "
    "0::BIGINT AS topic_offset, msg_key, NULL::TIMESTAMP AS landed_at, value FROM ("
    + BINLOG_TO_CHANGE_TOPIC_SQL + ")), " + MIRROR_SNAPSHOT_SQL[len("WITH "):])

CATEGORY_SALES_REPORT_SQL = "WITH source_rows AS (SELECT * FROM mirror_rows)," + _ORDERS_CTE + r""",
sold AS (
  SELECT o.*, c.cells['commodityTypeId'] AS category_id, g.cells['categoryName'] AS category_name
  FROM valid_orders o
  LEFT JOIN mirror_rows c ON c.table_name = 'mysql.mall.commodity' AND c.row_key = o.commodity_id
  LEFT JOIN mirror_rows g ON g.table_name = 'mysql.mall.category' AND g.row_key = c.cells['commodityTypeId'])
SELECT category_id, category_name, grain, period, sum(pay_amount)::DECIMAL(18,2) AS total_money,
       count(*)::BIGINT AS total_count
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain, unnest([day, month, year]) AS period FROM sold)
GROUP BY ALL
"""

MIRROR_DRIFT_SQL = "WITH expected AS (" + MIRROR_MERGE_BASE_SQL + r"""),
s AS (SELECT table_name, row_key, e.key AS column_name, e.value AS stored_value
      FROM (SELECT table_name, row_key, unnest(map_entries(cells)) AS e FROM mirror_rows) WHERE e.value IS NOT NULL),
x AS (SELECT table_name, row_key, e.key AS column_name, e.value AS expected_value
      FROM (SELECT table_name, row_key, unnest(map_entries(cells)) AS e FROM expected) WHERE e.value IS NOT NULL)
SELECT table_name, row_key, column_name, stored_value, expected_value,
  CASE WHEN stored_value IS NULL THEN 'missing' WHEN expected_value IS NULL THEN 'surplus' ELSE 'stale' END AS drift
FROM s FULL JOIN x USING (table_name, row_key, column_name)
WHERE stored_value IS DISTINCT FROM expected_value
"""

VISITOR_ERASURE_SQL = r"""
WITH listed AS (
  SELECT DISTINCT json_extract_string(body, '$.userID') AS user_id FROM collector_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT 'user_history' AS table_name, row_key, map_from_entries(list_filter(
    [{'k': 'user_id', 'v': user_id}, {'k': 'channel_id', 'v': channel_id},
     {'k': 'last_visited_time', 'v': last_visited_time}], lambda p: p.v IS NOT NULL)) AS cells
FROM user_history WHERE NOT EXISTS (
  SELECT 1 FROM listed l WHERE trim(l.user_id) <> '' AND l.user_id = regexp_extract(row_key, '^(.*):[^:]*$', 1))
UNION ALL
SELECT table_name, row_key, cells FROM mirror_rows WHERE table_name <> 'mysql.mall.orders' OR NOT EXISTS (
  SELECT 1 FROM listed l WHERE trim(l.user_id) <> '' AND l.user_id = cells['userId'])
"""
