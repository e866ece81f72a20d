import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import events as E
from tests.oracle import assert_matches_sql, duck_rows, normalise


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_parsed_and_quarantined_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(E.parse_events(spark, tables), tables, E.PARSE_EVENTS_SQL)
    assert_matches_sql(E.quarantine_event_lines(spark, tables), tables, E.QUARANTINE_SQL)


def test_every_line_parsed_or_quarantined_once(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/event_lines.parquet")
    parsed = E.parse_events(spark, sf01).select("file", "line_no")
    bad = E.quarantine_event_lines(spark, sf01).select("file", "line_no")
    assert parsed.count() + bad.count() == lines.count()
    assert parsed.intersect(bad).count() == 0
    assert spark.table(E.STAGING_VIEW).count() == parsed.count()


@pytest.mark.parametrize("job,sql", [
    ("product_performance", "PRODUCT_FACTS_SQL"),
    ("logistics_summary", "LOGISTICS_SQL"),
    ("engagement_events", "ENGAGEMENT_EVENTS_SQL"),
    ("trend_windows", "TREND_WINDOWS_SQL"),
])
def test_jobs_match_sql(spark, sf01, job, sql):
    assert_matches_sql(getattr(E, job)(spark, sf01), sf01, getattr(E, sql))


def test_parse_keeps_partial_lines(spark):
    # Made-up lines covering the dirty cases of the landed stream.
    rows = [
        ("f", 1, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), '{"event_id":"a","price":"12.5","user_id":3,"timestamp":"1772915129"}'),
        ("f", 2, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), '{"event_id":"b","price":12,"timestamp":"2026-03-02T03:00:00+02:00"}'),
        ("f", 3, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), '{"event_id":"c","timestamp":"06/03/2026 21:59:49"'),
        ("f", 4, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), '{"event_id":null,"action":"click"}'),
        ("f", 5, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), '[1,2]'),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no int, arrived_at timestamp, value string")
    parsed = {r.line_no: r for r in E.parse_lines(lines).collect()}
    assert sorted(parsed) == [1, 2]
    assert parsed[1].price is None and parsed[1].user_id == 3 and parsed[1].event_timestamp is None
    assert parsed[2].price == 12.0 and parsed[2].event_timestamp == dt.datetime(2026, 3, 2, 1, 0)
    reasons = {r.line_no: r.reason for r in E.quarantine_lines(lines).collect()}
    assert reasons == {3: "malformed_json", 4: "missing_event_id", 5: "malformed_json"}


def test_scan_event_day_prefers_yesterday(spark, sf01):
    day = E.scan_event_day(spark, sf01, "2026-03-05")
    dates = {r.d for r in day.select(F.to_date("arrived_at").alias("d")).distinct().collect()}
    assert dates == {dt.date(2026, 3, 4)}
    today = E.scan_event_day(spark, sf01, "2026-03-02")
    assert {r.d for r in today.select(F.to_date("arrived_at").alias("d")).distinct().collect()} == {dt.date(2026, 3, 2)}
    with pytest.raises(RuntimeError):
        E.scan_event_day(spark, sf01, "2027-01-01")


def test_daily_facts_use_only_the_day(spark, sf01):
    facts = E.daily_event_facts(spark, sf01, "2026-03-05").collect()
    _, expected = duck_rows(sf01, E.PRODUCT_FACTS_SQL.replace(
        "FROM event_lines", "FROM (SELECT * FROM event_lines WHERE CAST(arrived_at AS DATE) = DATE '2026-03-04')"))
    assert len(facts) == len(expected)
    again = E.daily_event_facts(spark, sf01, "2026-03-05")
    assert normalise(again.collect()) == normalise(facts)
    assert spark.table("ecommerce_facts.logistics_summary").count() > 0


def test_alert_records_format(spark):
    w = spark.createDataFrame(
        [("7", dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 5), 12), ("None", dt.datetime(2026, 3, 2, 0, 1), dt.datetime(2026, 3, 2, 0, 6), 9)],
        "product_key string, window_start timestamp, window_end timestamp, click_count bigint")
    rows = {r.row_key: r for r in E.alert_records(w).collect()}
    assert rows["7_1772409900000"].alert_trend is True
    assert rows["7_1772409900000"].window_start == "2026-03-02 00:00:00"
    assert rows["None_1772409960000"].alert_trend is False


def test_approx_buyers_within_bounds(spark, sf01):
    est = {(r.dt, r.product_id): r.est_users for r in E.approx_daily_buyers(spark, sf01).collect()}
    _, exact = duck_rows(sf01, E.PARSED_EVENTS_SQL + "SELECT dt, product_id, count(DISTINCT user_id) FROM events GROUP BY ALL")
    assert len(est) == len(exact)
    for d, p, n in exact:
        e = est[(d, p)]
        assert abs(e - n) <= (2 if n < 40 else 0.05 * n)


def _brute_force_late(events):
    out = set()
    best = None
    for ev in sorted(events, key=lambda e: (e[2], e[0], e[1])):
        file, line_no, arrived, t, key = ev
        if best is not None:
            wm = best - dt.timedelta(seconds=30)
            first = t.replace(second=0, microsecond=0)
            for k in range(5):
                start = first - dt.timedelta(minutes=k)
                if start + dt.timedelta(minutes=5) <= wm:
                    out.add((file, line_no, key, start, wm))
        best = t if best is None else max(best, t)
    return out


def test_late_events_equal_brute_force(spark, sf01):
    eng = E.engagement(spark.read.parquet(f"{sf01}/event_lines.parquet"))
    rows = [(r.file, r.line_no, r.arrived_at, r.event_time, r.product_key) for r in eng.collect()]
    got = {tuple(r) for r in E.late_events(eng).collect()}
    assert got == _brute_force_late(rows)
    assert len(got) > 0


def test_late_events_of_one_moment_spread_over_several_ranges(spark):
    # Made-up events that all arrive at once, with event times that jump back and forth.
    begin, seen = dt.datetime(2026, 3, 5, 12), dt.datetime(2026, 3, 5, 14)
    rows = [("f", n, seen, begin + dt.timedelta(seconds=n * 7919 % 3600), f"p{n % 3}") for n in range(600)]
    events = spark.createDataFrame(rows, "file string, line_no int, arrived_at timestamp, event_time timestamp, product_key string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        late = E.late_events(events)
        assert len(late.inputFiles()) > 1
        assert {tuple(r) for r in late.collect()} == _brute_force_late(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lines_are_parsed_strictly(spark):
    # Made-up lines, each broken in one way.
    values = ['{"event_id": "a", "price": 2}', '{"event_id": 5}', '{"event_id": "b"} tail', '{"event_id": "c"}]', '{"event_id": "d"}, "x": 1',
              '{"event_id": "e", "price": "NaN", "timestamp": "12:30", "action": 7}', "[1]", "", None, " {\"event_id\": \"f\"} "]
    lines = spark.createDataFrame([("f", i, None, v) for i, v in enumerate(values)], "file string, line_no int, arrived_at timestamp, value string")
    got = {r.event_id: (r.price, r.action, r.event_timestamp) for r in E.parse_lines(lines).collect()}
    assert got == {"a": (2.0, None, None), "e": (None, None, None), "f": (None, None, None)}
    reasons = {r.line_no: r.reason for r in E.quarantine_lines(lines).collect()}
    assert reasons == {1: "missing_event_id"} | {i: "malformed_json" for i in (2, 3, 4, 6, 7, 8)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_funnel_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(E.purchase_funnel(spark, tables), tables, E.PURCHASE_FUNNEL_SQL)


def test_episodes_join_touching_windows(spark):
    # Made-up bursts: two ten minutes apart, which touch no window of each other, and one a minute after the first.
    start = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(minutes=m, seconds=s) for m, n in ((0, 10), (1, 12), (20, 11)) for s in range(n)]
    events = spark.createDataFrame([("7", t) for t in times] + [("8", start)], "product_key string, event_time timestamp")
    got = sorted((r.started_at.minute, r.ended_at.minute, r.alerts, r.peak_count, r.peak_start.minute, r.events) for r in E.alert_episodes(events).collect())
    assert got == [(16, 25, 5, 11, 16, 11), (56, 6, 6, 22, 57, 22)]


def test_huge_prices_and_text_that_completes_an_object(spark):
    # Made-up lines.
    values = ['{"event_id":"a","price":1e400}', '{"event_id":"b"},"end":0}', '{"event_id":"c"}],[', '{"event_id":"d","price":2}']
    lines = spark.createDataFrame([("f", k, None, v) for k, v in enumerate(values)], "file string, line_no int, arrived_at timestamp, value string")
    assert {r.event_id: r.price for r in E.parse_lines(lines).collect()} == {"a": None, "d": 2.0}
    assert {r.line_no for r in E.quarantine_lines(lines).collect()} == {1, 2}
