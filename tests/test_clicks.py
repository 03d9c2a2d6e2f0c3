"""Click decoding, visitor flags and channel reports on hand-built cases."""

from __future__ import annotations

import json

import pytest
from builders import click_log, click_message, ms
from pyspark.sql import functions as F

from shopstream.functions.columns import utc_labels
from shopstream.functions.ranges import range_cuts, with_range
from shopstream.operators import clicks, traffic, visitors
from shopstream.sources.topics import arrival_order, click_topic

# The eight clicks of the worked example: (seq, user, channel, browser, time, hits).
EXAMPLE = [
    (1, "u1", "c1", "chrome", "2024-01-31 10:00", 1),
    (2, "u1", "c1", "firefox", "2024-01-31 10:30", 1),
    (3, "u1", "c1", "chrome", "2024-01-31 11:00", 1),
    (4, "u2", "c1", "chrome", "2024-01-31 11:05", 2),
    (5, "u1", "c2", "chrome", "2024-01-31 11:10", 1),
    (6, "u1", "c1", "chrome", "2024-02-01 09:00", 1),
    (7, "u1", "c1", "chrome", "2024-01-31 11:30", 1),
    (8, "u1", "c1", "chrome", "2024-02-01 09:10", 1),
]
ARRIVAL = {1: "1111", 2: "0000", 3: "0100", 4: "1111", 5: "1111", 6: "0111", 7: "0000", 8: "0111"}
EVENT_TIME = {**ARRIVAL, 8: "0000"}


def example_clicks(spark):
    rows = [(seq, click_message(u, c, ms(t), browser=b, hits=h)) for seq, u, c, b, t, h in EXAMPLE]
    return clicks.decode_clicks(click_topic(click_log(spark, rows)))


def flag_map(df):
    return {r.seq: f"{r.is_new}{r.is_hour_new}{r.is_day_new}{r.is_month_new}" for r in df.collect()}


@pytest.mark.parametrize("order,expected", [("arrival", ARRIVAL), ("event_time", EVENT_TIME)])
def test_flags_worked_example(spark, order, expected):
    assert flag_map(visitors.visitor_flags(example_clicks(spark), order=order)) == expected


@pytest.mark.parametrize("order,expected", [("arrival", ARRIVAL), ("event_time", EVENT_TIME)])
def test_hot_visitor_buckets_give_same_flags(spark, order, expected):
    # every visitor with more than one click is "hot" and split into tiny buckets
    flagged = visitors.visitor_flags(example_clicks(spark), order=order, hot_threshold=1, range_rows=2)
    assert flag_map(flagged) == expected


def test_reports_worked_example(spark):
    flagged = visitors.visitor_flags(example_clicks(spark))
    rows = {(r.channel_id, r.grain, r.period): (r.pv, r.uv, r.new_count, r.old_count)
            for r in traffic.traffic_report(flagged).collect()}
    assert rows[("c1", "hour", "2024013110")] == (2, 1, 1, 0)
    assert rows[("c1", "hour", "2024013111")] == (4, 2, 1, 1)
    assert rows[("c1", "hour", "2024020109")] == (2, 2, 0, 2)
    assert rows[("c1", "day", "20240131")] == (6, 2, 2, 0)
    assert rows[("c1", "month", "202402")] == (2, 2, 0, 2)
    assert rows[("c2", "month", "202401")] == (1, 1, 1, 0)
    browser = {(r.channel_id, r.browser, r.grain): (r.pv, r.uv, r.new_count, r.old_count)
               for r in traffic.dimension_report(flagged, "browser").collect()}
    assert browser[("c1", "firefox", "day")] == (1, 0, 0, 0)
    hits = {r.channel_id: r.visited for r in traffic.channel_hits(example_clicks(spark)).collect()}
    assert hits == {"c1": 8, "c2": 1}
    fresh = traffic.channel_freshness(flagged, hourly_old_only=True)
    assert fresh.filter((F.col("grain") != "hour") & (F.col("old_count") != 0)).count() == 0


def test_uv_is_new_plus_old_and_dimensions_sum_to_channel(spark):
    flagged = visitors.visitor_flags(example_clicks(spark))
    channel = {(r.channel_id, r.grain, r.period): (r.pv, r.uv, r.new_count, r.old_count)
               for r in traffic.traffic_report(flagged).collect()}
    for pv, uv, new, old in channel.values():
        assert uv == new + old
    for dim in ("browser", "network", "area"):
        summed = (traffic.dimension_report(flagged, dim)
                  .groupBy("channel_id", "grain", "period")
                  .agg(*[F.sum(m).alias(m) for m in traffic.MEASURES]).collect())
        assert {(r.channel_id, r.grain, r.period): (r.pv, r.uv, r.new_count, r.old_count)
                for r in summed} == channel


def test_all_reports_matches_single_reports(spark):
    flagged = visitors.visitor_flags(example_clicks(spark))
    long = traffic.all_reports(flagged)
    browser = {(r.channel_id, r.dimension, r.grain, r.period): (r.pv, r.uv, r.new_count, r.old_count)
               for r in long.filter(F.col("report") == "channel_browser").collect()}
    single = {(r.channel_id, r.browser, r.grain, r.period): (r.pv, r.uv, r.new_count, r.old_count)
              for r in traffic.dimension_report(flagged, "browser").collect()}
    assert browser == single
    realhot = long.filter(F.col("report") == "channel_realhot").collect()
    assert {r.channel_id: r.visited for r in realhot} == {"c1": 8, "c2": 1}
    assert all(r.pv is None and r.period is None for r in realhot)


def test_reports_are_summed_by_one_dimension_at_a_time(spark):
    # made-up clicks that all differ in browser, network and area taken together
    rows = [(i, click_message(str(i % 7), "3", ms("2026-03-01 10:00"), browser=f"b{i % 2}", network=f"n{i % 3}", city=f"c{i % 5}"))
            for i in range(30)]
    flagged = visitors.visitor_flags(clicks.decode_clicks(click_topic(click_log(spark, rows))))
    long = traffic.all_reports(flagged)
    assert "Expand" in long._jdf.queryExecution().executedPlan().toString()
    for dimension in ("browser", "network", "area"):
        found = long.filter(F.col("report") == f"channel_{dimension}").select(
            "channel_id", "dimension", "grain", "period", *traffic.MEASURES)
        assert sorted(found.collect()) == sorted(traffic.dimension_report(flagged, dimension).collect())
        assert sorted(traffic.all_reports(flagged, [f"channel_{dimension}"]).collect(), key=str) == sorted(
            long.filter(F.col("report") == f"channel_{dimension}").collect(), key=str)


def test_rejects_and_reasons(spark):
    # made-up malformed messages of every kind
    good = click_message("7", "3", ms("2026-03-01 10:00"))
    rows = [
        (1, good),
        (2, "probe message"),
        (3, ""),
        (4, "[1, 2]"),
        (5, json.dumps({"count": 1, "message": "{}"})),
        (6, json.dumps({"count": 1, "message": "{}", "timestamp": "123"})),
        (7, json.dumps({"count": 1, "message": "{}", "timestamp": 1.5})),
        (8, json.dumps({"count": 1, "message": {"userID": 1}, "timestamp": 5})),
        (9, json.dumps({"count": 1, "message": "{\"userID\": 1", "timestamp": 5})),
        (10, json.dumps({"count": 1, "message": "[1]", "timestamp": 5})),
        (11, json.dumps({"message": "{}", "timestamp": 5})),
    ]
    topic = click_topic(click_log(spark, rows))
    reasons = {r.seq: r.reason for r in clicks.click_rejects(topic).collect()}
    assert reasons == {2: "not_json", 3: "not_json", 4: "not_json", 5: "no_timestamp",
                       6: "no_timestamp", 7: "no_timestamp", 8: "bad_message",
                       9: "bad_message", 10: "bad_message"}
    decoded = {r.seq: r for r in clicks.decode_clicks(topic).collect()}
    assert set(decoded) == {1, 11}
    assert decoded[11].hits == 1 and decoded[11].user_id is None


def test_text_fields_kept_exactly(spark):
    when = ms("2026-03-01 10:00")
    rows = [
        (1, click_message(100000000, 3, when)),
        (2, click_message("100000000", 3, when)),
        (3, click_message(" 5", 3, when, browser=" Petrel", city=None, network=None)),
        (4, click_message("", 3, when, extra_key="ignored")),
    ]
    decoded = {r.seq: r for r in clicks.decode_clicks(click_topic(click_log(spark, rows))).collect()}
    assert decoded[1].user_id == decoded[2].user_id == "100000000"
    assert decoded[1].channel_id == "3" and decoded[1].entry_time == str(when)
    assert decoded[3].user_id == " 5" and decoded[3].browser == " Petrel"
    assert decoded[3].city is None and decoded[3].network is None
    wide = {r.seq: r for r in clicks.widen_clicks(
        clicks.decode_clicks(click_topic(click_log(spark, rows)))).collect()}
    assert wide[3].area == "xpnull"
    assert (wide[1].hour, wide[1].day, wide[1].month) == ("2026030110", "20260301", "202603")


def test_blank_users_are_always_new(spark):
    when = ms("2026-03-01 10:00")
    rows = [(i, click_message(user, "1", when + i)) for i, user in
            enumerate(["", "  ", None, "", "u"], start=1)]
    flagged = visitors.visitor_flags(clicks.decode_clicks(click_topic(click_log(spark, rows))))
    flags = flag_map(flagged)
    assert flags == {1: "1111", 2: "1111", 3: "1111", 4: "1111", 5: "1111"}


def test_labels_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = [(1, click_message("u", "1", ms("2026-03-31 23:30")))]
        wide = clicks.widen_clicks(clicks.decode_clicks(click_topic(click_log(spark, rows)))).first()
        assert (wide.hour, wide.day, wide.month) == ("2026033123", "20260331", "202603")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_history_seeds_first_click(spark):
    from shopstream import schemas
    when = ms("2026-03-01 10:00")
    rows = [(1, click_message("u1", "1", when)), (2, click_message("u2", "1", when)),
            (3, click_message("u3", "1", when)), (4, click_message("u1", "1", when + 3_600_000))]
    history = spark.createDataFrame([
        ("u1:1", "u1", "1", str(when - 600_000)),          # same hour before: not new in hour
        ("u2:1", "u2", "1", str(when - 86_400_000 * 40)),   # earlier month
        ("u3:1", "u3", "1", " "),                            # blank time counts as none
    ], schemas.USER_HISTORY)
    decoded = clicks.decode_clicks(click_topic(click_log(spark, rows)))
    flags = flag_map(visitors.visitor_flags(decoded, history=history))
    assert flags == {1: "0100", 2: "0111", 3: "1111", 4: "0100"}
    lookup = {r.seq: r.last_visited_time for r in visitors.history_lookup(decoded, history).collect()}
    assert lookup == {1: str(when - 600_000), 2: str(when - 86_400_000 * 40), 3: " ", 4: str(when - 600_000)}


def test_visitor_history_last_arrival_wins_and_refresh(spark):
    from shopstream import schemas
    late, early = ms("2026-03-01 09:00"), ms("2026-03-01 10:00")
    rows = [(1, click_message("u1", "1", early)), (2, click_message("u1", "1", late)),
            (3, click_message(" ", "1", early)), (4, click_message("u2", "2", early))]
    decoded = clicks.decode_clicks(click_topic(click_log(spark, rows)))
    last = {r.row_key: r.last_visited_ms for r in visitors.visitor_history(decoded).collect()}
    assert last == {"u1:1": late, "u2:2": early}
    stored = spark.createDataFrame([("u1:1", "u1", "1", str(early + 1)), ("old:9", None, None, "")],
                                   schemas.USER_HISTORY)
    refreshed = {r.row_key: r for r in visitors.refresh_history(
        stored, visitors.visitor_history(decoded)).collect()}
    assert refreshed["u1:1"].last_visited_time == str(late)
    assert refreshed["old:9"].user_id is None and refreshed["old:9"].last_visited_time == ""
    assert refreshed["u2:2"].last_visited_time == str(early)


def test_collector_wrapping(spark):
    import datetime as dt

    from shopstream import schemas
    received = dt.datetime(2026, 3, 1, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, received, '{"userID": 1}'), (2, received, None), (3, received, ""),
         (4, received, "not json")], schemas.COLLECTOR_REQUESTS)
    out = {r.request_id: json.loads(r.value) for r in clicks.wrap_requests(requests).collect()}
    assert set(out) == {1, 4}
    assert out[1] == {"count": 1, "message": '{"userID": 1}', "timestamp": ms("2026-03-01 10:00:00") + 123}
    assert out[4]["message"] == "not json"


def test_repeated_rows_flag_once(spark):
    when = ms("2026-03-01 10:00")
    rows = [(1, click_message("u", "1", when)), (1, click_message("u", "1", when)),
            (2, click_message("u", "1", when + 3_600_000)), (2, click_message("u", "1", when + 3_600_000))]
    decoded = clicks.decode_clicks(click_topic(click_log(spark, rows)))
    for order in ("arrival", "event_time"):
        flagged = visitors.visitor_flags(decoded, order=order).collect()
        by_seq = {}
        for r in flagged:
            by_seq.setdefault(r.seq, []).append(f"{r.is_new}{r.is_hour_new}{r.is_day_new}{r.is_month_new}")
        assert sorted(by_seq[1]) == ["0000", "1111"]
        assert sorted(by_seq[2]) == ["0000", "0100"]


def test_stored_visit_without_user_is_no_history(spark):
    clicks_in = clicks.decode_clicks(click_topic(click_log(spark, [
        (1, click_message("u", "1", ms("2026-03-02 10:00"))), (2, click_message("v", "1", ms("2026-03-02 10:00")))])))
    stored = spark.createDataFrame([("u:1", None, "1", "1700000000000"), ("v:1", "v", "1", "1700000000000")],
                                   "row_key string, user_id string, channel_id string, last_visited_time string")
    flagged = visitors.visitor_flags(clicks_in, history=stored)
    assert {r.user_id: r.is_new for r in flagged.collect()} == {"u": 1, "v": 0}


def test_chosen_reports_equal_their_part_of_all(spark):
    rows = [(i, click_message(f"u{i % 5}", str(i % 3), ms("2026-03-01 00:00") + i * 7_000_000, browser="ab"[i % 2]))
            for i in range(60)]
    flagged = visitors.visitor_flags(clicks.decode_clicks(click_topic(click_log(spark, rows))))
    everything = {tuple(r) for r in traffic.all_reports(flagged).collect()}
    some = {tuple(r) for r in traffic.all_reports(flagged, ["channel_realhot", "channel_area"]).collect()}
    assert some == {r for r in everything if r[0] in ("channel_realhot", "channel_area")}
    assert traffic.all_reports(flagged, []).count() == 0


def test_text_after_an_object_is_rejected(spark):
    good = click_message("u", "1", ms("2026-03-02 10:00"))
    inner = good.replace('"message": "{', '"message": "{').replace('}", "timestamp"', '} x", "timestamp"')
    found = clicks.click_rejects(click_topic(click_log(spark, [(1, good), (2, good + " x"), (3, inner)]))).collect()
    assert {(r.seq, r.reason) for r in found} == {(2, "not_json"), (3, "bad_message")}


def test_kafka_messages_are_ordered_by_arrival(spark):
    rows = [(1_700_000_000_000, 5, 9_000_000), (1_700_000_000_001, 2_000, 3), (1_700_000_000_002, 5, 9_000_001)]
    log = spark.createDataFrame(rows, "at long, part int, off long")
    order = [r[0] for r in log.select(arrival_order(F.col("at"), F.col("part"), F.col("off"))).collect()]
    assert order == sorted(set(order))


def test_kafka_order_compares_time_partition_and_offset(spark):
    """No two messages change places, whatever their offsets."""
    rows = [(at, part, off) for at in (1_700_000_000_000, 1_700_000_000_001) for part in (0, 9, 10, 70_000)
            for off in (0, 9, 4_095, 4_096, 2**40, 2**63 - 1)]
    log = spark.createDataFrame(rows[::-1], "at long, part int, off long")
    ordered = log.orderBy(arrival_order(F.col("at"), F.col("part"), F.col("off")))
    assert [tuple(r) for r in ordered.collect()] == rows


def test_only_strict_json_is_decoded(spark):
    """Made-up broken messages: text behind an object, and a number that JSON does not have."""
    good = click_message("u", "1", ms("2026-03-02 10:00"))
    inner = lambda text: json.dumps({"message": text, "timestamp": 0})
    rows = [(1, good), (2, good + " x}"), (3, good + good), (4, inner('{"userID": NaN}')), (5, inner('{"userID": 1}} x}')),
            (6, inner('{"userID": 1}, {}')), (7, inner("{}")), (8, inner(' {"userID": "}"} '))]
    parsed = clicks.parse_click_messages(click_topic(click_log(spark, rows)))
    assert {r.seq: r.reason for r in parsed.collect()} == {
        1: None, 2: "not_json", 3: "not_json", 4: "bad_message", 5: "bad_message", 6: "bad_message", 7: None, 8: None}


def test_months_of_far_years_stay_apart(spark):
    labels = utc_labels(F.col("ms"))
    row = spark.createDataFrame([(327_000_000_000_000,)], "ms long").select(labels["day"], labels["month"]).first()
    assert row[0].startswith("+12332") and len(row[1]) == 8 and row[0].startswith(row[1])


@pytest.mark.parametrize("step", [1, 10_000_019])
def test_ranges_hold_equally_many_rows(spark, step):
    """Dense and sparse values give the same few ranges, in order."""
    rows = spark.range(0, 100_000 * step, step)
    cuts = range_cuts(rows, F.col("id"), 10_000)
    ranges = with_range(rows, F.col("id"), cuts).groupBy("_range").agg(F.count("*"), F.min("id"), F.max("id")).orderBy("_range").collect()
    assert 8 <= len(ranges) <= 14 and max(r[1] for r in ranges) <= 20_000
    assert all(a[3] < b[2] for a, b in zip(ranges, ranges[1:]))
    assert range_cuts(rows, F.col("id"), 100_000) == []


def test_numbers_keep_their_digits(spark):
    message = ('{"userID": 1.50, "channelID":1e3, "city": "a: 2.50, \\"3.0\\" ", "network": -0.10, "province": "'
               + '\\\\' * 20_000 + '", "categoryID": 12}')
    bad = '{"userID": 1.5.0}'
    rows = [(i, json.dumps({"message": m, "timestamp": 0})) for i, m in enumerate([message, bad])]
    found = clicks.decode_clicks(click_topic(click_log(spark, rows))).collect()
    assert [(r.user_id, r.channel_id, r.city, r.network, r.category_id) for r in found] == [
        ("1.50", "1e3", 'a: 2.50, "3.0" ', "-0.10", "12")]
    assert found[0].province == "\\" * 20_000


def test_timestamps_out_of_range_are_rejected(spark):
    rows = [(i, json.dumps({"message": "{}", "timestamp": t}))
            for i, t in enumerate([2**62, -2**62, 2**70, clicks.LAST_MILLISECOND + 1, 5])]
    topic = click_topic(click_log(spark, rows))
    assert {r.seq: r.reason for r in clicks.click_rejects(topic).collect()} == dict.fromkeys(range(4), "no_timestamp")
    assert [r.seq for r in clicks.decode_clicks(topic).collect()] == [4]
