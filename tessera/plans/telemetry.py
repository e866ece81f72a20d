"""Telemetry analytics over scraped metric samples and load-test request logs.

``metric_samples(metric, series, ts, le, value)`` holds counters, cumulative
histogram buckets and gauges, one sample per scrape. Counter work starts from
per-series increases (``counter_increases``), computed with a ``lag`` window
partitioned by series, so each task handles whole series and never a global
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import interpolated_percentiles
from tessera.session import run_folder
from tessera.sources.tables import read_table

RATE_METRICS = ["api_requests_total", "consumer_indexed_total", "consumer_dlq_total"]
LATENCY_BUCKETS = "api_request_seconds_bucket"
CACHE_HITS, CACHE_MISSES = "cache_hits_total", "cache_misses_total"
END_OFFSET, COMMITTED_OFFSET = "topic_end_offset", "group_committed_offset"
QUANTILES = [0.5, 0.95, 0.99]
# Load-test p95 targets in milliseconds, per scenario.
P95_TARGETS_MS = {"uncached": 500.0, "cached": 50.0, "mixed": 500.0, "stress": 2000.0}


def label(name: str, series: str = "series") -> Column:
    """Value of label ``name`` in a ``k="v",...`` label set, null when absent."""
    v = F.regexp_extract(F.col(series), f'(?:^|,){name}="([^"]*)"', 1)
    return F.when(F.col(series).rlike(f'(?:^|,){name}="'), v)


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


# ---------------------------------------------------------------- counters

def counter_increases(samples: DataFrame) -> DataFrame:
    """Increase between consecutive samples of each series (and bucket bound).

    Repeated samples count once and null values are skipped. A value below
    its predecessor is a counter reset, so the increase is the value itself.
    """
    clean = samples.filter(F.col("value").isNotNull()).dropDuplicates(["metric", "series", "ts", "le"])
    w = Window.partitionBy("metric", "series", "le").orderBy("ts")
    prev = F.lag("value").over(w)
    inc = clean.withColumn("prev", prev).filter(F.col("prev").isNotNull())
    return inc.withColumn(
        "increase", F.when(F.col("value") < F.col("prev"), F.col("value")).otherwise(F.col("value") - F.col("prev"))
    ).select("metric", "series", "le", "ts", "increase")


def rates_per_minute(samples: DataFrame, metrics: list[str] = RATE_METRICS) -> DataFrame:
    inc = counter_increases(samples.filter(F.col("metric").isin(metrics)))
    return (
        inc.groupBy("metric", label("status").alias("status"), F.date_trunc("minute", "ts").alias("window_start"))
        .agg((F.sum("increase") / 60.0).alias("rate"))
    )


def counter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_per_minute(_samples(spark, tables_dir))


# ---------------------------------------------------------------- histogram quantiles

def quantiles_per_minute(samples: DataFrame, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Per minute, quantiles interpolated linearly inside cumulative buckets summed over instances.

    Each minute's buckets are gathered into one small sorted array (its size
    is the number of bucket bounds, fixed by the metric), then every
    quantile is read off that array with higher-order functions.
    """
    inc = counter_increases(samples.filter(F.col("metric") == LATENCY_BUCKETS).filter(F.col("le").isNotNull()))
    per_le = inc.groupBy(F.date_trunc("minute", "ts").alias("window_start"), "le").agg(F.sum("increase").alias("cum"))
    buckets = per_le.groupBy("window_start").agg(F.array_sort(F.collect_list(F.struct("le", "cum"))).alias("b"))
    qs = buckets.withColumn("quantile", F.explode(F.array(*[F.lit(float(q)) for q in quantiles])))
    expr = """
      CASE WHEN total IS NULL OR total = 0 THEN NULL
           WHEN b[idx].le = double('inf') THEN max_finite
           ELSE lower + (b[idx].le - lower) * (q_rank - below) / (b[idx].cum - below)
      END
    """
    scored = (
        qs.withColumn("total", F.expr("try_element_at(filter(b, x -> x.le = double('inf')), 1).cum"))
        .withColumn("q_rank", F.col("quantile") * F.col("total"))
        .withColumn("idx", F.expr("array_position(transform(b, x -> x.cum >= q_rank), true) - 1"))
        .withColumn("lower", F.expr("CASE WHEN idx > 0 THEN b[idx - 1].le ELSE 0D END"))
        .withColumn("below", F.expr("CASE WHEN idx > 0 THEN b[idx - 1].cum ELSE 0D END"))
        .withColumn("max_finite", F.expr("array_max(transform(filter(b, x -> x.le != double('inf')), x -> x.le))"))
        .withColumn("value", F.expr(expr))
    )
    return scored.select("window_start", "quantile", F.col("value").cast("double").alias("value"))


def histogram_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles_per_minute(_samples(spark, tables_dir))


# ---------------------------------------------------------------- cache hit ratio

def hit_ratios(samples: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Hit ratio per aligned window and overall (null ``window_start``), rounded half-even to 4 places."""
    inc = counter_increases(samples.filter(F.col("metric").isin(CACHE_HITS, CACHE_MISSES)))
    inc = inc.select(
        F.window("ts", window).start.alias("window_start"),
        F.when(F.col("metric") == CACHE_HITS, F.col("increase")).otherwise(0.0).alias("h"),
        F.when(F.col("metric") == CACHE_MISSES, F.col("increase")).otherwise(0.0).alias("m"),
    )
    sums = [F.sum("h").cast("double").alias("hits"), F.sum("m").cast("double").alias("misses")]
    per_window = inc.groupBy("window_start").agg(*sums)
    overall = inc.agg(*sums).select(F.lit(None).cast("timestamp").alias("window_start"), "hits", "misses")
    both = per_window.unionByName(overall)
    denom = F.col("hits") + F.col("misses")
    return both.withColumn("ratio", F.when(denom > 0, F.bround(F.col("hits") / denom, 4)))


def hit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_ratios(_samples(spark, tables_dir))


# ---------------------------------------------------------------- consumer backlog

def backlog(samples: DataFrame) -> DataFrame:
    """End minus committed offset summed over partitions, at each end-offset scrape of an instance.

    Each sample changes one partition's contribution ``max(end - committed, 0)``;
    the backlog at a time is the running sum of those changes over the
    instance, so no grid of times by partitions is ever built.
    """
    s = samples.filter(F.col("metric").isin(END_OFFSET, COMMITTED_OFFSET)).dropDuplicates(["metric", "series", "ts", "le"])
    s = s.select(
        label("instance").alias("instance"), label("partition").alias("partition"), "ts",
        F.when(F.col("metric") == END_OFFSET, F.struct(F.col("value").alias("v"))).alias("end_s"),
        F.when(F.col("metric") == COMMITTED_OFFSET, F.struct(F.col("value").alias("v"))).alias("com_s"),
    )
    at_ts = s.groupBy("instance", "partition", "ts").agg(
        F.first("end_s", ignorenulls=True).alias("end_s"), F.first("com_s", ignorenulls=True).alias("com_s")
    )
    wp = Window.partitionBy("instance", "partition").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    state = at_ts.withColumn("end_last", F.last("end_s", ignorenulls=True).over(wp)).withColumn(
        "com_last", F.last("com_s", ignorenulls=True).over(wp)
    )
    contribution = F.when(
        F.col("end_last.v").isNotNull(),
        F.greatest(F.col("end_last.v") - F.coalesce(F.col("com_last.v"), F.lit(0.0)), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    state = state.withColumn("c", contribution)
    delta = state.withColumn(
        "delta", F.col("c") - F.coalesce(F.lag("c").over(Window.partitionBy("instance", "partition").orderBy("ts")), F.lit(0.0))
    )
    wi = Window.partitionBy("instance").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    running = delta.withColumn("lag", F.sum("delta").over(wi))
    at_end = running.filter(F.col("end_s").isNotNull()).groupBy("instance", "ts").agg(F.first("lag").alias("lag"))
    peak = F.max("lag").over(Window.partitionBy("instance"))
    return at_end.withColumn("is_peak", F.col("lag") == peak).select("instance", "ts", F.col("lag").cast("double"), "is_peak")


def backlog_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog(_samples(spark, tables_dir))


# ---------------------------------------------------------------- overview

def service_minutes(samples: DataFrame) -> DataFrame:
    """The service dashboard: one row per minute with any sample, null where a figure does not exist."""
    rate, metric = F.col("rate"), F.col("metric")
    requests = metric == "api_requests_total"
    failed = F.coalesce(F.col("status").try_cast("int").between(500, 599), F.lit(False))
    rates = rates_per_minute(samples).groupBy("window_start").agg(
        F.sum(F.when(requests, rate)).alias("requests_per_second"),
        F.sum(F.when(requests, F.when(failed, rate).otherwise(0.0))).alias("errors_per_second"),
        F.sum(F.when(metric == "consumer_indexed_total", rate)).alias("indexed_per_second"),
        F.sum(F.when(metric == "consumer_dlq_total", rate)).alias("dead_letters_per_second"))
    latency = quantiles_per_minute(samples).groupBy("window_start").agg(
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(f"p{q * 100:.0f}") for q in QUANTILES])
    lag = backlog(samples).groupBy(F.date_trunc("minute", "ts").alias("window_start")).agg(F.max("lag").alias("backlog"))
    ratios = hit_ratios(samples).select(F.col("window_start").alias("five_minutes"), F.col("ratio").alias("hit_ratio"))
    minutes = samples.select(F.date_trunc("minute", "ts").alias("window_start")).filter("window_start IS NOT NULL").distinct()
    minutes = minutes.withColumn("five_minutes", F.window("window_start", "5 minutes").start)
    out = minutes.join(rates, "window_start", "left").join(latency, "window_start", "left").join(lag, "window_start", "left")
    return out.join(ratios, "five_minutes", "left").select(
        "window_start", "requests_per_second", "errors_per_second", "p50", "p95", "p99", "hit_ratio",
        "indexed_per_second", "dead_letters_per_second", "backlog")


def operations_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service_minutes(_samples(spark, tables_dir))


# ---------------------------------------------------------------- load-test reports

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def run_percentiles(requests: DataFrame) -> DataFrame:
    """Exact p50/p95/p99 per run and scenario (linear interpolation between closest ranks).

    Order statistics come from rank-window narrowing (``interpolated_percentiles``),
    so no task ever holds a whole run's latencies.
    """
    per = interpolated_percentiles(requests, ["run", "scenario"], "latency_ms", QUANTILES)
    cols = [F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(name) for q, name in zip(QUANTILES, ("p50", "p95", "p99"))]
    return per.groupBy("run", "scenario").agg(*cols)


def slo_report(requests: DataFrame, targets: dict[str, float] = P95_TARGETS_MS) -> DataFrame:
    runs = run_percentiles(requests)
    target = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(float(v)))])
    aggs = [F.count("*").alias("runs")]
    for name in ("p50", "p95", "p99"):
        aggs += [F.median(name).alias(f"{name}_median"), F.min(name).alias(f"{name}_min"), F.max(name).alias(f"{name}_max")]
    aggs.append(F.count_if(F.col("p95") < target[F.col("scenario")]).alias("runs_meeting"))
    return runs.groupBy("scenario").agg(*aggs).withColumn("target_ms", target[F.col("scenario")]).select(
        "scenario", "runs", "p50_median", "p50_min", "p50_max", "p95_median", "p95_min", "p95_max",
        "p99_median", "p99_min", "p99_max", "target_ms", "runs_meeting",
    )


def run_throughput(requests: DataFrame) -> DataFrame:
    """Per run: requests per second over the run's span and its error rate (non-2xx, timeouts included)."""
    span = F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))
    per_run = requests.groupBy("run", "scenario").agg(
        F.count("*").alias("requests"),
        (span / 1e6).alias("seconds"),
        F.count_if((F.col("status") < 200) | (F.col("status") > 299)).alias("errors"),
    )
    return per_run.withColumn("throughput_rps", F.try_divide(F.col("requests"), F.col("seconds"))).withColumn(
        "error_rate", F.col("errors") / F.col("requests")
    )


def latency_slo_report(spark: SparkSession, tables_dir: str, report_folder: str | None = None) -> DataFrame:
    """Scenario report; per-run throughput and the worst error rate go to a side folder."""
    requests = _requests(spark, tables_dir)
    folder = report_folder or run_folder(spark, "latency_slo")
    runs = run_throughput(requests)
    runs.write.mode("errorifexists").parquet(f"{folder}/runs")
    runs.groupBy("scenario").agg(F.max("error_rate").alias("worst_error_rate")).write.mode("errorifexists").parquet(
        f"{folder}/worst_error_rate"
    )
    return slo_report(requests)


def approx_quantiles(requests: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate percentiles per run and scenario from mergeable sketches (rank error about 1/accuracy)."""
    p = F.percentile_approx("latency_ms", [float(q) for q in QUANTILES], accuracy)
    per = requests.filter(F.col("latency_ms").isNotNull()).groupBy("run", "scenario").agg(p.alias("p"))
    return per.select(
        "run", "scenario",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in QUANTILES]).alias("quantile"), F.col("p").alias("latency_ms"))).alias("z"),
    ).select("run", "scenario", F.col("z.quantile").alias("quantile"), F.col("z.latency_ms").alias("latency_ms"))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantiles(_requests(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

INCREASES_SQL = """
WITH clean AS (
  SELECT DISTINCT metric, series, ts, le, value FROM metric_samples WHERE value IS NOT NULL
), inc AS (
  SELECT metric, series, le, ts, value,
         lag(value) OVER (PARTITION BY metric, series, le ORDER BY ts) AS prev
  FROM clean
), increases AS (
  SELECT metric, series, le, ts, CASE WHEN value < prev THEN value ELSE value - prev END AS increase
  FROM inc WHERE prev IS NOT NULL
)
"""

COUNTER_RATES_SQL = INCREASES_SQL + """
SELECT metric,
       CASE WHEN regexp_matches(series, '(?:^|,)status="') THEN regexp_extract(series, '(?:^|,)status="([^"]*)"', 1) END AS status,
       date_trunc('minute', ts) AS window_start,
       sum(increase) / 60.0 AS rate
FROM increases WHERE metric IN ('api_requests_total', 'consumer_indexed_total', 'consumer_dlq_total')
GROUP BY ALL
"""

HIT_RATIO_SQL = INCREASES_SQL + """
, hm AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
         CASE WHEN metric = 'cache_hits_total' THEN increase ELSE 0 END AS h,
         CASE WHEN metric = 'cache_misses_total' THEN increase ELSE 0 END AS m
  FROM increases WHERE metric IN ('cache_hits_total', 'cache_misses_total')
), agg AS (
  SELECT window_start, sum(h) AS hits, sum(m) AS misses FROM hm GROUP BY window_start
  UNION ALL SELECT NULL, sum(h), sum(m) FROM hm
)
SELECT window_start, hits, misses,
  CASE WHEN hits + misses > 0 THEN round_even(hits / (hits + misses), 4) END AS ratio FROM agg
"""

LATENCY_SLO_SQL = """
WITH runs AS (
  SELECT run, scenario,
    quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95, quantile_cont(latency_ms, 0.99) AS p99
  FROM request_log WHERE latency_ms IS NOT NULL GROUP BY ALL
), t AS (
  SELECT * FROM (VALUES ('uncached', 500.0), ('cached', 50.0), ('mixed', 500.0), ('stress', 2000.0)) v(scenario, target_ms)
)
SELECT scenario, count(*) AS runs,
  median(p50) AS p50_median, min(p50) AS p50_min, max(p50) AS p50_max,
  median(p95) AS p95_median, min(p95) AS p95_min, max(p95) AS p95_max,
  median(p99) AS p99_median, min(p99) AS p99_min, max(p99) AS p99_max,
  any_value(t.target_ms) AS target_ms, count(*) FILTER (WHERE p95 < t.target_ms) AS runs_meeting
FROM runs LEFT JOIN t USING (scenario) GROUP BY scenario
"""
