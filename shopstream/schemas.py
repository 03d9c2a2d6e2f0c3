"""Declared schemas of the landed topics, stored tables and wire messages.

Nothing is inferred: every reader passes one of these, so a malformed file or
message can never change the shape of a job's output.
"""

from __future__ import annotations

from pyspark.sql import types as T

# click topic as landed: one row per delivered message, re-deliveries repeat
CLICK_LOG = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# row-change topic as landed
CHANGE_LOG = T.StructType([
    T.StructField("msg_seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# request bodies received by the click collector
COLLECTOR_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# stored last visit per visitor and channel, all cells as text
USER_HISTORY = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("last_visited_time", T.StringType()),
])

# stored report totals, all counts as text
METRIC_TOTALS = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("visited", T.StringType()),
    T.StructField("pv", T.StringType()),
    T.StructField("uv", T.StringType()),
    T.StructField("new_count", T.StringType()),
    T.StructField("old_count", T.StringType()),
])

# mirrored keyed tables: one row per table and row key
MIRROR_ROWS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
])

_IMAGE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("updated", T.BooleanType()),
]))

# captured database log entries
BINLOG_ENTRIES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("execute_ms", T.LongType()),
    T.StructField("poll_number", T.LongType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("before", _IMAGE),
        T.StructField("after", _IMAGE),
    ]))),
])

# The twelve click fields, wire name -> column name.  Every value is read as
# text so that JSON numbers keep their digits.
CLICK_FIELDS = {
    "browserType": "browser",
    "categoryID": "category_id",
    "channelID": "channel_id",
    "city": "city",
    "country": "country",
    "entryTime": "entry_time",
    "leaveTime": "leave_time",
    "network": "network",
    "produceID": "product_id",
    "province": "province",
    "source": "source",
    "userID": "user_id",
}

# The click JSON inside an envelope, as a member of an object that goes on behind it.
WRAPPED_CLICK = T.StructType([
    T.StructField("click", T.StructType([T.StructField(wire, T.StringType()) for wire in CLICK_FIELDS])),
    T.StructField("end", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# The twelve order cells, wire name -> column name.
ORDER_TEXT_FIELDS = {
    "orderId": "order_id",
    "userId": "user_id",
    "merchantId": "merchant_id",
    "commodityId": "commodity_id",
    "activityNum": "activity_num",
    "payMethod": "pay_method",
    "createTime": "create_time",
}
ORDER_AMOUNT_FIELDS = {
    "orderAmount": "order_amount",
    "payAmount": "pay_amount",
    "benefitAmount": "benefit_amount",
    "voucherAmount": "voucher_amount",
}

# Changed column of a change event, as decoded.
CHANGE_COLUMNS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("changed", T.BooleanType()),
]))
