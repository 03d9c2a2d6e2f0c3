"""Properties checked against serial Python models on random inputs."""

from __future__ import annotations

import datetime as dt
import random

from builders import  click_log, click_message
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.operators import clicks, visitors, windows
from shopstream.sources.topics import click_topic

BASE = 1_772_000_000_000  # an epoch-millisecond instant in early 2026
HOUR = 3_600_000


def serial_flags(events):
    """Arrival-order model: events are (seq, user, channel, ms) sorted by seq."""
    last = {}
    out = {}
    for seq, user, channel, when in sorted(events):
        if user is None or user.strip() == "":
            out[seq] = "1111"
            continue
        key = (user, channel)
        prev = last.get(key)
        if prev is None:
            out[seq] = "1111"
        else:
            labels = [dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc) for t in (when, prev)]
            fmt = ["%Y%m%d%H", "%Y%m%d", "%Y%m"]
            out[seq] = "0" + "".join("1" if labels[0].strftime(f) > labels[1].strftime(f) else "0"
                                     for f in fmt)
        last[key] = when
    return out


event_lists = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", " ", "u3"]), st.sampled_from(["1", "2"]),
              st.integers(min_value=0, max_value=24 * 45)),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(event_lists, st.integers(min_value=1, max_value=4), st.randoms())
def test_flags_match_serial_model(spark, events, bucket, rnd):
    # random clicks landing in random order; hours drawn over six weeks
    rows, model_input = [], []
    for seq, (user, channel, hours) in enumerate(events, start=1):
        when = BASE + hours * HOUR + rnd.randint(0, HOUR - 1)
        rows.append((seq, click_message(user, channel, when)))
        model_input.append((seq, user, channel, when))
    rnd.shuffle(rows)
    decoded = clicks.decode_clicks(click_topic(click_log(spark, rows)))
    for kwargs in ({}, {"hot_threshold": 2, "range_rows": bucket}):
        flagged = visitors.visitor_flags(decoded, **kwargs).collect()
        got = {r.seq: f"{r.is_new}{r.is_hour_new}{r.is_day_new}{r.is_month_new}" for r in flagged}
        assert got == serial_flags(model_input)


def serial_mirror(events):
    """Apply (order, table_key, event, cols) in log order to a dict of rows."""
    rows = {}
    for _, event, cols in sorted(events, key=lambda e: e[0]):
        key = cols[0][1]
        if event == "DELETE":
            rows.pop(key, None)
            continue
        row = rows.setdefault(key, {})
        for name, value, changed in cols:
            if (event == "INSERT" or changed) and value is not None:
                row[name] = value
    return {k: v for k, v in rows.items() if v}


def test_restamp_ranges_equal_one_range(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 60):
        when = BASE + seq * 1000 - (rnd.randint(0, 30) * 1000 if seq % 5 == 0 else 0)
        rows.append((seq, seq % 3, click_message("u", "1", when)))
    topic = click_topic(click_log(spark, rows))
    parsed = clicks.parse_click_messages(topic)
    decoded = parsed.filter("reason IS NULL").select("topic_partition", *clicks.CLICK_COLUMNS)
    one = {r.seq: r.window_time for r in windows.restamp_late(decoded).collect()}
    split = {r.seq: r.window_time for r in windows.restamp_late(decoded, range_rows=4).collect()}
    assert one == split
    running = {}
    for seq, part, value in rows:
        when = dt.datetime.fromtimestamp(
            __import__("json").loads(value)["timestamp"] / 1000, dt.timezone.utc)
        running[part] = max(running.get(part, when), when)
        assert one[seq].astimezone(dt.timezone.utc) == running[part]
