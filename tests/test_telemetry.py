import datetime as dt
import math
from collections import defaultdict

import pytest

from tessera.plans import telemetry as T
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [
    ("counter_rates", "COUNTER_RATES_SQL"),
    ("hit_ratio", "HIT_RATIO_SQL"),
    ("latency_slo_report", "LATENCY_SLO_SQL"),
])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(T, job)(spark, tables), tables, getattr(T, sql))


def increases(samples):
    series = defaultdict(dict)
    for s in samples:
        if s["value"] is not None:
            series[(s["metric"], s["series"], s["le"])][s["ts"]] = s["value"]
    out = []
    for key, pts in series.items():
        ordered = sorted(pts.items())
        for (_, a), (t, b) in zip(ordered, ordered[1:]):
            out.append((key, t, b if b < a else b - a))
    return out


@pytest.fixture(scope="module", params=["sf01", "odd"])
def samples(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, [r.asDict() for r in spark.read.parquet(f"{folder}/metric_samples.parquet").collect()]


def test_histogram_quantiles(spark, samples):
    folder, rows = samples
    per = defaultdict(lambda: defaultdict(float))
    for (metric, _, le), t, inc in increases(rows):
        if metric == "api_request_seconds_bucket" and le is not None:
            per[t.replace(second=0, microsecond=0)][le] += inc
    want = {}
    for minute, buckets in per.items():
        bs = sorted(buckets.items())
        total = buckets.get(math.inf)
        finite = max(le for le, _ in bs if le != math.inf)
        for q in (0.5, 0.95, 0.99):
            if not total:
                want[(minute, q)] = None
                continue
            rank = q * total
            lower, below = 0.0, 0.0
            for le, cum in bs:
                if cum >= rank:
                    want[(minute, q)] = finite if le == math.inf else lower + (le - lower) * (rank - below) / (cum - below)
                    break
                lower, below = le, cum
    got = {(r.window_start, r.quantile): r.value for r in T.histogram_quantiles(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9


def label(series, name):
    for part in series.split(","):
        k, _, v = part.partition("=")
        if k == name:
            return v.strip('"')
    return None


def test_backlog(spark, samples):
    folder, rows = samples
    seen = {}
    for s in rows:
        if s["metric"] in ("topic_end_offset", "group_committed_offset"):
            seen[(s["metric"], s["series"], s["ts"])] = s["value"]
    end = defaultdict(lambda: defaultdict(list))
    com = defaultdict(lambda: defaultdict(list))
    for (metric, series, ts), v in seen.items():
        target = end if metric == "topic_end_offset" else com
        target[label(series, "instance")][label(series, "partition")].append((ts, v))
    want = {}
    for inst, parts in end.items():
        times = sorted({t for pts in parts.values() for t, _ in pts})
        lags = {}
        for t in times:
            total = 0.0
            for p, pts in parts.items():
                e = [v for ts, v in sorted(pts, key=lambda x: x[0]) if ts <= t]
                if not e or e[-1] is None:
                    continue
                c = [v for ts, v in sorted(com[inst][p], key=lambda x: x[0]) if ts <= t]
                committed = c[-1] if c and c[-1] is not None else 0.0
                total += max(e[-1] - committed, 0.0)
            lags[t] = total
        peak = max(lags.values())
        for t, v in lags.items():
            want[(inst, t)] = (v, v == peak)
    got = {(r.instance, r.ts): (r.lag, r.is_peak) for r in T.backlog_series(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (v, p) in want.items():
        assert abs(got[k][0] - v) < 1e-6 and got[k][1] == p


def test_approx_quantiles_rank_error(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/request_log.parquet").filter("latency_ms IS NOT NULL").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.run, r.scenario)].append(r.latency_ms)
    got = T.approx_latency_quantiles(spark, sf01).collect()
    assert len(got) == 3 * len(groups)
    for r in got:
        vals = sorted(groups[(r.run, r.scenario)])
        n = len(vals)
        ranks = [i for i, v in enumerate(vals) if v == r.latency_ms]
        assert ranks and min(abs(i - r.quantile * n) for i in ranks) <= 0.01 * n + 1


def test_counter_reset_is_an_increase(spark):
    # Made-up samples of one counter with a restart in the middle.
    t0 = dt.datetime(2026, 3, 5, 14, 0, 0)
    rows = [("api_requests_total", 'instance="a",status="200"', t0 + dt.timedelta(seconds=10 * i), None, v)
            for i, v in enumerate([10.0, 20.0, 5.0, 15.0, 15.0])]
    df = spark.createDataFrame(rows, "metric string, series string, ts timestamp, le double, value double")
    r = T.rates_per_minute(df).first()
    assert r.status == "200" and abs(r.rate - (10 + 5 + 10 + 0) / 60) < 1e-12


def test_overview_leaves_missing_figures_null(spark):
    # Made-up samples: a counter over two minutes with one failing series, and a lone sample of another metric later.
    def at(minute):
        return dt.datetime(2026, 3, 5, 12, minute, tzinfo=dt.timezone.utc)

    rows = [("api_requests_total", 'status="200"', at(0), None, 0.0), ("api_requests_total", 'status="200"', at(1), None, 60.0),
            ("api_requests_total", 'status="503"', at(1), None, 0.0), ("api_requests_total", 'status="503"', at(2), None, 30.0),
            ("other", "", at(9), None, 1.0)]
    samples = spark.createDataFrame(rows, "metric string, series string, ts timestamp, le double, value double")
    got = {r.window_start.minute: (r.requests_per_second, r.errors_per_second, r.p95, r.backlog) for r in T.service_minutes(samples).collect()}
    assert got == {0: (None, None, None, None), 1: (1.0, 0.0, None, None), 2: (0.5, 0.5, None, None), 9: (None, None, None, None)}
