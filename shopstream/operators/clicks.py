"""Click messages: envelope decoding, rejects, re-delivery removal and widening.

A landed click message is an envelope ``{"count", "message", "timestamp"}``
whose ``message`` is the click JSON encoded a second time.  The envelope is
parsed once into a VARIANT so the JSON type of each member can be checked (an
integer ``timestamp``, a string ``message``); the inner click is parsed with
an all-text schema so that JSON numbers keep exactly the digits that were sent.
Both parses are built-in expressions, so decoding runs inside generated code
with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.columns import (
    INTEGER_VARIANT_TYPES, filter_computed, is_one_json_object, looks_like_json_object, parse_in_list, quote_numbers,
    utc_labels)

CLICK_COLUMNS = ["seq", "hits", "event_time"] + list(schemas.CLICK_FIELDS.values())

REJECT_NOT_JSON = "not_json"
REJECT_NO_TIMESTAMP = "no_timestamp"
REJECT_BAD_MESSAGE = "bad_message"

# The furthest epoch millisecond, before or after 1970, that a TIMESTAMP can hold.
LAST_MILLISECOND = 9_223_372_036_854_775

def parse_click_messages(topic: DataFrame) -> DataFrame:
    """Parse every landed click row; ``reason`` is NULL for valid rows.

    ``topic`` has the click-topic shape (``seq``, ``value``, and optionally
    ``topic_partition``, ``topic_offset``, ``landed_at``, which are carried).
    Valid rows get ``hits``, ``event_time`` and the twelve click fields; a
    rejected row keeps its value and gets the first reason that applies:
    ``not_json`` (not a JSON object), ``no_timestamp`` (missing, null or not
    an integer that a TIMESTAMP can hold) or ``bad_message`` (missing, not a
    string, or not a JSON object once decoded).
    """
    carried = [c for c in topic.columns if c not in ("value",)]
    # Parse once into a column; every check below reads that column.
    env = topic.select(*carried, "value", parse_in_list("value").alias("_env"))
    members = env.select(
        *carried, "value",
        is_one_json_object("value", F.col("_env")).alias("_env_ok"),
        F.try_variant_get("_env", "$[0].timestamp", "variant").alias("_tsv"),
        F.try_variant_get("_env", "$[0].message", "variant").alias("_msgv"),
        F.try_variant_get("_env", "$[0].count", "bigint").alias("_count"))
    ts_ok = F.col("_tsv").isNotNull() & F.schema_of_variant("_tsv").isin(*INTEGER_VARIANT_TYPES)
    msg_is_text = F.col("_msgv").isNotNull() & (F.schema_of_variant("_msgv") == F.lit("STRING"))
    staged = members.select(
        *carried, "value", "_env_ok",
        F.when(ts_ok, F.variant_get("_tsv", "$", "bigint")).alias("_any_ts"),
        F.when(msg_is_text, F.variant_get("_msgv", "$", "string")).alias("_msg"),
        "_count")
    held = F.col("_any_ts").between(-LAST_MILLISECOND, LAST_MILLISECOND)
    # the member behind the click shows that the message ends where its object ends
    wrapped = F.concat(F.lit('{"click":'), quote_numbers(F.col("_msg")), F.lit(',"end":"1"}'))
    click = F.from_json(wrapped, schemas.WRAPPED_CLICK, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = staged.withColumns({"_click": click, "_ts": F.when(held, F.col("_any_ts"))})
    inner_ok = (F.col("_click").isNotNull()
                & F.col("_click._corrupt_record").isNull()
                & F.col("_click.end").isNotNull() & F.col("_click.click").isNotNull()
                & looks_like_json_object("_msg"))
    reason = (F.when(~F.col("_env_ok"), F.lit(REJECT_NOT_JSON))
              .when(F.col("_ts").isNull(), F.lit(REJECT_NO_TIMESTAMP))
              .when(F.col("_msg").isNull() | ~inner_ok, F.lit(REJECT_BAD_MESSAGE)))
    fields = [F.col(f"_click.click.{wire}").alias(name)
              for wire, name in schemas.CLICK_FIELDS.items()]
    return parsed.select(
        *carried, "value",
        reason.alias("reason"),
        F.coalesce(F.col("_count"), F.lit(1)).alias("hits"),
        F.timestamp_millis(F.col("_ts")).alias("event_time"),
        *fields,
    )


def decode_clicks(topic: DataFrame) -> DataFrame:
    """Valid click rows, one per landed row (re-deliveries included)."""
    parsed = parse_click_messages(topic)
    return filter_computed(parsed, F.col("reason").isNull()).select(*CLICK_COLUMNS)


def click_rejects(topic: DataFrame) -> DataFrame:
    """Rows that cannot be decoded, with the reason, for the rejects table."""
    parsed = parse_click_messages(topic)
    return (filter_computed(parsed, F.col("reason").isNotNull())
            .select("seq", "topic_partition", "topic_offset", "value", "reason"))


def dedup_redeliveries(landed: DataFrame, key: str = "msg_seq") -> DataFrame:
    """Keep one copy of each landed message.

    Re-delivered copies repeat the whole row, so any copy may be kept; the
    aggregate is partial per task before the shuffle.
    """
    return landed.dropDuplicates([key])


def area(country: Column | str = "country", province: Column | str = "province",
         city: Column | str = "city") -> Column:
    """Country, province and city joined with no separator; NULL parts read 'null'."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("null"))
             for c in (country, province, city)]
    return F.concat(*parts)


def widen_clicks(clicks: DataFrame) -> DataFrame:
    """Decoded clicks plus area and UTC hour, day and month labels."""
    labels = utc_labels(F.unix_millis("event_time"))
    return clicks.select(
        "seq", "hits", "event_time", "channel_id", "user_id", "browser", "network",
        area().alias("area"),
        labels["hour"].alias("hour"), labels["day"].alias("day"),
        labels["month"].alias("month"))


def wrap_requests(requests: DataFrame, body: str = "body",
                  received_at: str = "received_at") -> DataFrame:
    """Collector step: wrap request bodies in the click envelope, unvalidated.

    A null or empty body yields nothing; any other body, JSON or not, becomes
    the ``message`` string with ``count`` 1 and the receive time in epoch
    milliseconds (truncated) as ``timestamp``.
    """
    kept = requests.filter(F.col(body).isNotNull() & (F.length(body) > 0))
    envelope = F.struct(
        F.lit(1).cast("bigint").alias("count"),
        F.col(body).alias("message"),
        F.unix_millis(received_at).alias("timestamp"))
    return kept.select("request_id", F.to_json(envelope).alias("value"))
