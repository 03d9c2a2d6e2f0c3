"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Calendar labels are computed from epoch milliseconds, which
makes them UTC labels whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# The three calendar grains of the click reports, finest first, with the width
# of their yyyyMMddHH / yyyyMMdd / yyyyMM labels.
CLICK_GRAINS = ("hour", "day", "month")
# The three calendar grains of the payment report, finest first.
PAY_GRAINS = ("day", "month", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(_col(ts))


def utc_day_label(ms: Column | str) -> Column:
    """yyyyMMdd of an epoch-millisecond instant, in UTC."""
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def utc_labels(ms: Column | str) -> dict[str, Column]:
    """Hour, day and month labels (yyyyMMddHH, yyyyMMdd, yyyyMM) in UTC."""
    ms = _col(ms)
    day = utc_day_label(ms)
    hour_of_day = F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24))
    return {
        "hour": F.concat(day, F.lpad(hour_of_day.cast("string"), 2, "0")),
        "day": day,
        "month": F.left(day, F.length(day) - 2),  # years beyond 9999 have more digits
    }


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    text = _col(text)
    return text.isNull() | text.rlike(r"^\s*$")


def looks_like_json_object(text: Column | str) -> Column:
    """True when the first and last non-blank characters are the braces of an object."""
    text = _col(text)
    # most messages have no blanks around the braces and need no pattern
    return (text.startswith("{") & text.endswith("}")) | text.rlike(r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$")


def parse_in_list(text: Column | str) -> Column:
    """JSON text parsed as the first member of a list that has one more; its paths begin with ``$[0]``.

    Parsers stop after the first value, so text that goes on behind it is only
    noticed by what follows (:func:`is_one_json_object`).
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"end"]')))


def is_one_json_object(text: Column | str, parsed: Column) -> Column:
    """True when the text is one JSON object and nothing else; ``parsed`` is its :func:`parse_in_list`."""
    ends = F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == "end", F.lit(False))
    return F.coalesce(looks_like_json_object(text), F.lit(False)) & ends


# A bare fraction or exponent behind a colon, and the step from one bare number
# to the next over whole strings.  Possessive quantifiers keep long texts off the stack.
FRACTION = r":[ \t\r\n]*-?[0-9]+[.eE]"
NEXT_NUMBER = (r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n,}\]])")


def all_numbers_quoted(text: Column) -> Column:
    """JSON text with its numbers turned into strings of the same digits."""
    return F.regexp_replace(text, NEXT_NUMBER, '$1"$2"')


def quote_numbers(text: Column) -> Column:
    """JSON text with its numbers turned into strings, where the parser would respell one (1.50, 1e3)."""
    return F.when(text.rlike(FRACTION), all_numbers_quoted(text)).otherwise(text)


INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def decimal_2(text: Column | str) -> Column:
    """Trimmed decimal text rounded half up to two places, or NULL.

    The intermediate scale of 18 keeps the rounding exact for float noise such
    as 4.600000000003; values that do not fit DECIMAL(18,2) become NULL.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    wide = trimmed.try_cast("decimal(38,18)")
    return wide.try_cast("decimal(18,2)")


def exact_millis(text: Column | str) -> Column:
    """Text holding a whole number of epoch milliseconds as BIGINT, or NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^-?[0-9]{1,18}$"), text.cast("bigint"))


def filter_computed(df, condition: Column):
    """Filter on columns computed in ``df`` without recomputing them.

    Spark pushes a filter below the projection that defines its columns and
    inlines their expressions, so filtering on a decode result would run the
    JSON parse once for the filter and again for the output.  A cheap
    non-deterministic column (the task's partition id) referenced by the
    condition keeps the filter above that projection, so each row is parsed
    once.
    """
    barrier = "_filter_barrier"
    return (df.withColumn(barrier, F.spark_partition_id())
            .filter(condition & (F.col(barrier) >= 0))
            .drop(barrier))
