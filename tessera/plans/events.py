"""Commerce click-stream jobs: parsing, quarantine, daily facts and trend windows.

Raw input is ``event_lines(file, line_no, arrived_at, value)``: one landed JSON
event per row. Everything here is column expressions, grouped aggregations and
windows; nothing is collected except the two-row day probe of the nightly scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.json_text import is_json_object, json_string
from tessera.session import materialise, run_folder, use_utc
from tessera.sources.tables import read_table

# Fields of one event as the landed JSON carries them.
EVENT_FIELDS = {"event_id": "STRING", "timestamp": "STRING", "user_id": "INT", "product_id": "INT", "product_name": "STRING",
                "category": "STRING", "action": "STRING", "price": "DOUBLE", "delivery_status": "STRING"}
# Text fields are read as VARIANT first, which remembers whether the JSON value was a string.
EVENT_SCHEMA = ", ".join(f"{name} {'VARIANT' if kind == 'STRING' else kind}" for name, kind in EVENT_FIELDS.items())

STAGING_VIEW = "stg_ecommerce_events"
FACTS_DATABASE = "ecommerce_facts"
ALERT_THRESHOLD = 10
WINDOW_LENGTH = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY_SECONDS = 30
# Nightly run date used when a caller does not pass one.
DEFAULT_RUN_DATE = "2026-03-05"


# ---------------------------------------------------------------- parsing

def _decoded(lines: DataFrame) -> DataFrame:
    """Attach ``j`` (the typed fields, null on type mismatches) and ``is_object``."""
    raw = lines.withColumn("raw", F.from_json("value", EVENT_SCHEMA, {"allowNonNumericNumbers": "false"}))
    finite = lambda number: F.when(F.abs(number) < float("inf"), number)  # a number too large for a double reads as infinite
    checked = {"STRING": json_string, "DOUBLE": finite, "INT": lambda number: number}
    fields = [checked[kind](F.col(f"raw.{name}")) for name, kind in EVENT_FIELDS.items()]
    typed = F.struct(*[field.alias(name) for field, name in zip(fields, EVENT_FIELDS)])
    return raw.withColumn("j", typed).withColumn("is_object", is_json_object(F.col("value"))).drop("raw")


def _to_timestamp(col_name: str) -> Column:
    """ISO-8601 text to a timestamp; an offset or Z is honoured, none means UTC; without a full date it is null."""
    return F.when(F.col(col_name).rlike(r"^\d{4}-\d{2}-\d{2}"), F.col(col_name).try_cast("timestamp"))


def parse_lines(lines: DataFrame, require_event_id: bool = True) -> DataFrame:
    """Typed events from landed lines, keeping ``file``, ``line_no`` and ``arrived_at``.

    A line that is not a JSON object is dropped; so is one without ``event_id``
    unless ``require_event_id`` is false. A field of the wrong JSON type is null
    while the rest of the line is kept. No deduplication: re-sent lines stay.
    """
    use_utc(lines.sparkSession)
    decoded = _decoded(lines).filter("is_object")
    if require_event_id:
        decoded = decoded.filter(F.col("j.event_id").isNotNull())
    cols = [F.col("file"), F.col("line_no"), F.col("arrived_at")]
    cols += [F.col(f"j.{name}").alias(name) for name in EVENT_FIELDS]
    parsed = decoded.select(*cols)
    return parsed.withColumn("event_timestamp", _to_timestamp("timestamp")).withColumn(
        "dt", F.to_date("event_timestamp")
    )


def parsed_event_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select("file", "line_no", *EVENT_FIELDS, "event_timestamp", "dt")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events, each with one reason; the complement of ``parse_lines``."""
    decoded = _decoded(lines)
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed_json"))
        .when(F.col("j.event_id").isNull(), F.lit("missing_event_id"))
    )
    return decoded.select("file", "line_no", reason.alias("reason"), "value").filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- day scan

def _day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def choose_event_day(lines: DataFrame, run_date) -> dt.date:
    """Yesterday if anything arrived then, else today; fail when neither day has lines.

    The probe reads only the two days (a range filter pushed into the scan)
    and brings back at most two rows.
    """
    run_day = _as_date(run_date)
    yesterday = run_day - dt.timedelta(days=1)
    lo, _ = _day_bounds(yesterday)
    _, hi = _day_bounds(run_day)
    present = {
        r["d"]
        for r in lines.filter((F.col("arrived_at") >= F.lit(lo)) & (F.col("arrived_at") < F.lit(hi)))
        .filter(~F.col("file").startswith("_"))
        .select(F.to_date("arrived_at").alias("d"))
        .distinct()
        .collect()
    }
    for day in (yesterday, run_day):
        if day in present:
            return day
    raise RuntimeError(f"no landed event lines on {yesterday} or {run_day}")


def lines_of_day(lines: DataFrame, day: dt.date) -> DataFrame:
    """Every completed line that arrived on ``day`` (UTC); in-progress files start with '_'."""
    lo, hi = _day_bounds(day)
    return lines.filter((F.col("arrived_at") >= F.lit(lo)) & (F.col("arrived_at") < F.lit(hi))).filter(
        ~F.col("file").startswith("_")
    )


# ---------------------------------------------------------------- daily facts

def product_facts(parsed: DataFrame) -> DataFrame:
    """Funnel counts, revenue, distinct users and conversion per (category, product_id, product_name)."""
    action = F.col("action")
    revenue = F.sum(F.when(action == "checkout", F.col("price")))
    agg = parsed.groupBy("category", "product_id", "product_name").agg(
        F.count_if(action == "click").alias("total_clicks"),
        F.count_if(action == "add_to_cart").alias("total_cart_additions"),
        F.count_if(action == "checkout").alias("total_checkouts"),
        F.coalesce(revenue.cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.countDistinct("user_id").alias("unique_buyers"),
    )
    return agg.withColumn(
        "conversion_rate",
        F.when(F.col("total_clicks") == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * F.col("total_checkouts") / F.col("total_clicks")
        ),
    )


def logistics_facts(parsed: DataFrame) -> DataFrame:
    """Checkouts joined to every delivery update of the same user, counted per (dt, status).

    Equivalent to the row-level many-to-many join, but both sides are first
    reduced to one row per user (and day or status) so a heavy user never
    multiplies rows: each checkout group is weighted by its number of updates.
    """
    checkouts = (
        parsed.filter(F.col("action") == "checkout")
        .groupBy("user_id", "dt")
        .agg(F.count("*").alias("n_checkouts"), F.sum(F.col("price")).alias("value"))
    )
    updates = (
        parsed.filter((F.col("action") == "delivery_status_update") & F.col("user_id").isNotNull())
        .groupBy("user_id", "delivery_status")
        .agg(F.count("*").alias("n_updates"))
    )
    pairs = checkouts.join(updates, "user_id", "left")
    weight = F.coalesce(F.col("n_updates"), F.lit(1))
    return pairs.groupBy("dt", "delivery_status").agg(
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("n_checkouts") * weight).otherwise(0))
        .cast("bigint").alias("orders_count"),
        F.sum(F.col("value") * weight).cast("double").alias("total_order_value"),
    )


def daily_buyers_estimate(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (dt, product_id); one small sketch per group."""
    return parsed.groupBy("dt", "product_id").agg(F.approx_count_distinct("user_id", rsd).alias("est_users"))


# ---------------------------------------------------------------- trend windows

def engagement(lines: DataFrame) -> DataFrame:
    """Click and add-to-cart events, with event time falling back to arrival time.

    Lines without ``event_id`` are kept here; a missing product becomes the
    key ``None``.
    """
    parsed = parse_lines(lines, require_event_id=False)
    return parsed.filter(F.col("action").isin("click", "add_to_cart")).select(
        "file",
        "line_no",
        "arrived_at",
        "event_id",
        F.coalesce(F.col("product_id").cast("string"), F.lit("None")).alias("product_key"),
        "action",
        F.coalesce(F.col("event_timestamp"), F.col("arrived_at")).alias("event_time"),
    )


def window_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Events per product (and ``keys``) in five-minute windows sliding by one minute (each event in five windows)."""
    return (
        events.groupBy(*keys, "product_key", F.window("event_time", WINDOW_LENGTH, WINDOW_SLIDE).alias("w"))
        .agg(F.count("*").alias("click_count"))
        .select(*keys, "product_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "click_count")
    )


def alert_records(windows: DataFrame, threshold: int = ALERT_THRESHOLD, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed alert records: ``{product}_{end millis}``, UTC-formatted bounds and the trend flag."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return windows.select(
        *keep,
        F.concat_ws("_", F.col("product_key"), F.unix_millis("window_end").cast("string")).alias("row_key"),
        F.col("product_key").alias("product_id"),
        F.col("click_count").cast("bigint").alias("click_count"),
        F.date_format("window_start", fmt).alias("window_start"),
        F.date_format("window_end", fmt).alias("window_end"),
        (F.col("click_count") >= threshold).alias("alert_trend"),
    )


def late_events(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Windows each engagement event is too late for under a trailing watermark.

    Events are taken in arrival order. The watermark before an event is the
    largest earlier event time minus the delay. Rather than one global ordered
    window (a single task), the arrival order is cut into ranges of about equal
    size, however many events a moment holds: a small table of the ranges'
    maxima gives the watermark carried into each, and a running maximum inside
    each range finishes the prefix.
    """
    order = ["arrived_at", "file", "line_no"]
    ranged = events.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    # written, since a task that is run again may cut the ranges elsewhere
    ev = materialise(ranged, run_folder(events.sparkSession, "arrivals"))
    part_max = ev.groupBy("part").agg(F.max("event_time").alias("part_max"))
    carried = part_max.select(
        "part",
        F.max("part_max").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = ev.withColumn("prev_in_part", F.max("event_time").over(inside)).join(carried, "part")
    seen = F.greatest("prev_in_part", "carried")
    wm = with_prev.withColumn("watermark", seen - F.expr(f"INTERVAL {delay_seconds} SECONDS")).filter(
        F.col("watermark").isNotNull()
    )
    first_start = F.date_trunc("minute", "event_time")
    starts = wm.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(4)))).withColumn(
        "window_start", first_start - F.make_dt_interval(F.lit(0), F.lit(0), F.col("k"))
    )
    lost = starts.filter(F.col("window_start") + F.expr("INTERVAL 5 MINUTES") <= F.col("watermark"))
    return lost.select("file", "line_no", "product_key", "window_start", "watermark")


def ordered_funnel(parsed: DataFrame) -> DataFrame:
    """Users per product who clicked, then put it in the cart, then checked out, each at or after the step before.

    Every step keeps one time per user and product, so repeated lines change nothing and the
    joins between steps have one row per key on one side.
    """
    events = parsed.filter(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    key = ["product_id", "user_id"]

    def first(action: str, after: DataFrame | None = None) -> DataFrame:
        rows = events.filter(F.col("action") == action).select(*key, F.col("event_timestamp").alias("t"))
        if after is not None:
            rows = rows.join(after, key).filter(F.col("t") >= F.col("reached"))
        return rows.groupBy(*key).agg(F.min("t").alias("reached"))

    clicked = first("click")
    carted = first("add_to_cart", clicked)
    bought = first("checkout", carted)
    steps = [df.select("product_id", F.lit(n).alias("step")) for n, df in enumerate((clicked, carted, bought))]
    counts = steps[0].union(steps[1]).union(steps[2]).groupBy("product_id").agg(
        *[F.count_if(F.col("step") == n).alias(name) for n, name in enumerate(("clicked", "carted", "bought"))])
    return counts.withColumns({"abandoned": F.col("carted") - F.col("bought"), "conversion": 100.0 * F.col("bought") / F.col("clicked")})


def alert_episodes(events: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Overlapping or touching alerting windows of a product as one episode, with its peak and its events.

    Events are counted per minute first: episodes begin and end on whole minutes, so their
    minutes join by equality.
    """
    hot = window_counts(events).filter(F.col("click_count") >= threshold)
    w = Window.partitionBy("product_key").orderBy("window_start")
    opens = F.coalesce(F.col("window_start") > F.lag("window_end").over(w), F.lit(True))
    numbered = hot.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(w))
    episodes = numbered.groupBy("product_key", "episode").agg(
        F.min("window_start").alias("started_at"), F.max("window_end").alias("ended_at"), F.count("*").alias("alerts"),
        F.max("click_count").alias("peak_count"),
        F.min_by("window_start", F.struct(-F.col("click_count"), F.col("window_start"))).alias("peak_start"))
    minutes = episodes.select("product_key", "episode", F.explode(F.expr(
        "sequence(started_at, ended_at - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)")).alias("minute"))
    per_minute = events.groupBy("product_key", F.date_trunc("minute", "event_time").alias("minute")).agg(F.count("*").alias("n"))
    held = minutes.join(per_minute, ["product_key", "minute"]).groupBy("product_key", "episode").agg(F.sum("n").alias("events"))
    return episodes.join(held, ["product_key", "episode"]).select(
        F.col("product_key").alias("product_id"), "started_at", "ended_at", "alerts", "peak_count", "peak_start", "events")


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_lines")


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every parseable line with an event id; also the SQL view ``stg_ecommerce_events``."""
    parsed = parsed_event_columns(parse_lines(_lines(spark, tables_dir)))
    parsed.createOrReplaceTempView(STAGING_VIEW)
    return parsed


def quarantine_event_lines(spark: SparkSession, tables_dir: str, dead_letter_dir: str | None = None) -> DataFrame:
    """Write unparseable lines with a reason to a dead-letter folder and return them."""
    folder = dead_letter_dir or run_folder(spark, "event_dead_letters")
    quarantine_lines(_lines(spark, tables_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def scan_event_day(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Raw lines of the chosen arrival day (yesterday else today); fails when neither has lines."""
    lines = _lines(spark, tables_dir)
    day = choose_event_day(lines, run_date)
    return lines_of_day(lines, day).select("file", "line_no", "arrived_at", "value")


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_facts(parse_lines(_lines(spark, tables_dir)))


def logistics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics_facts(parse_lines(_lines(spark, tables_dir)))


def approx_daily_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_buyers_estimate(parse_lines(_lines(spark, tables_dir)))


def daily_event_facts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                      database: str = FACTS_DATABASE) -> DataFrame:
    """Nightly job: scan one arrival day, parse it, and replace both fact tables.

    The day's parsed rows are written once and both facts read that copy, so
    the raw lines are scanned and parsed a single time.
    """
    lines = _lines(spark, tables_dir)
    day = choose_event_day(lines, run_date)
    parsed = parse_lines(lines_of_day(lines, day))
    staged_dir = run_folder(spark, "stg_ecommerce_events")
    parsed_event_columns(parsed).write.mode("errorifexists").parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    staged.createOrReplaceTempView(STAGING_VIEW)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    facts_dir = run_folder(spark, "facts")
    for name, facts in (("product_performance", product_facts(staged)), ("logistics_summary", logistics_facts(staged))):
        facts.write.mode("errorifexists").parquet(f"{facts_dir}/{name}")
        # Each run's facts live in their own folder and the table is pointed at it: readers always find
        # the table, and those of the previous version keep their files.
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{facts_dir}/{name}'")
        else:
            spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{facts_dir}/{name}'")
    return spark.table(f"{database}.product_performance")


def engagement_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement(_lines(spark, tables_dir)).drop("arrived_at")


def trend_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_counts(engagement(_lines(spark, tables_dir)))


def trend_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_records(window_counts(engagement(_lines(spark, tables_dir))))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_funnel(parse_lines(_lines(spark, tables_dir)))


def trend_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_episodes(engagement(_lines(spark, tables_dir)))


def late_engagement_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_events(engagement(_lines(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL
# Row-level statements of the same jobs for DuckDB over the raw tables, used
# by the tests as an independent check (no pre-aggregation, naive joins).

PARSED_EVENTS_SQL = """
WITH obj AS (
  SELECT file, line_no, arrived_at, value FROM event_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), typed AS (
  SELECT file, line_no, arrived_at,
    CASE WHEN json_type(value, '$.event_id') = 'VARCHAR' THEN json_extract_string(value, '$.event_id') END AS event_id,
    CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR' THEN json_extract_string(value, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(value, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.user_id') AS INTEGER) END AS user_id,
    CASE WHEN json_type(value, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.product_id') AS INTEGER) END AS product_id,
    CASE WHEN json_type(value, '$.product_name') = 'VARCHAR' THEN json_extract_string(value, '$.product_name') END AS product_name,
    CASE WHEN json_type(value, '$.category') = 'VARCHAR' THEN json_extract_string(value, '$.category') END AS category,
    CASE WHEN json_type(value, '$.action') = 'VARCHAR' THEN json_extract_string(value, '$.action') END AS action,
    CASE WHEN json_type(value, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(value, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(value, '$.delivery_status') = 'VARCHAR' THEN json_extract_string(value, '$.delivery_status') END AS delivery_status
  FROM obj
), all_events AS (
  SELECT *,
    CASE WHEN regexp_matches("timestamp", '^\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END AS event_timestamp
  FROM typed
), events AS (
  SELECT *, CAST(event_timestamp AS DATE) AS dt FROM all_events WHERE event_id IS NOT NULL
)
"""

PARSE_EVENTS_SQL = PARSED_EVENTS_SQL + """
SELECT file, line_no, event_id, "timestamp", user_id, product_id, product_name, category, action, price,
       delivery_status, event_timestamp, dt FROM events
"""

QUARANTINE_SQL = """
WITH checked AS (
  SELECT file, line_no, value,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN 'ok' ELSE 'malformed_json' END AS shape
  FROM event_lines
), typed AS (
  SELECT file, line_no, value, shape,
    CASE WHEN shape = 'ok' THEN coalesce(json_type(value, '$.event_id'), 'NULL') END AS id_type
  FROM checked
)
SELECT file, line_no, CASE WHEN shape = 'malformed_json' THEN shape ELSE 'missing_event_id' END AS reason, value
FROM typed WHERE shape = 'malformed_json' OR id_type = 'NULL'
"""

PRODUCT_FACTS_SQL = PARSED_EVENTS_SQL + """
SELECT category, product_id, product_name,
  count(*) FILTER (WHERE action = 'click') AS total_clicks,
  count(*) FILTER (WHERE action = 'add_to_cart') AS total_cart_additions,
  count(*) FILTER (WHERE action = 'checkout') AS total_checkouts,
  coalesce(sum(price) FILTER (WHERE action = 'checkout'), 0) AS total_revenue,
  count(DISTINCT user_id) AS unique_buyers,
  CASE WHEN count(*) FILTER (WHERE action = 'click') = 0 THEN 0.0
       ELSE 100.0 * count(*) FILTER (WHERE action = 'checkout') / count(*) FILTER (WHERE action = 'click') END AS conversion_rate
FROM events GROUP BY ALL
"""

LOGISTICS_SQL = PARSED_EVENTS_SQL + """
, checkouts AS (SELECT user_id, price, dt FROM events WHERE action = 'checkout'),
  updates AS (SELECT user_id, delivery_status FROM events WHERE action = 'delivery_status_update')
SELECT c.dt, u.delivery_status, count(c.user_id) AS orders_count, sum(c.price) AS total_order_value
FROM checkouts c LEFT JOIN updates u ON c.user_id = u.user_id
GROUP BY ALL
"""

ENGAGEMENT_SQL = PARSED_EVENTS_SQL + """
, engaged AS (
  SELECT file, line_no, event_id, coalesce(CAST(product_id AS VARCHAR), 'None') AS product_key, action,
         coalesce(event_timestamp, arrived_at) AS event_time
  FROM all_events WHERE action IN ('click', 'add_to_cart')
)
"""

ENGAGEMENT_EVENTS_SQL = ENGAGEMENT_SQL + "SELECT * FROM engaged"

TREND_WINDOWS_SQL = ENGAGEMENT_SQL + """
, placed AS (
  SELECT product_key, date_trunc('minute', event_time) - to_minutes(k) AS window_start
  FROM engaged, range(0, 5) AS r(k)
)
SELECT product_key, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS click_count
FROM placed GROUP BY ALL
"""

TREND_ALERTS_SQL = TREND_WINDOWS_SQL.replace(
    "SELECT product_key, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS click_count\nFROM placed GROUP BY ALL",
    "SELECT product_key || '_' || CAST(epoch_ms(window_start + INTERVAL 5 MINUTE) AS VARCHAR) AS row_key,\n"
    "       product_key AS product_id, count(*) AS click_count,\n"
    "       strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,\n"
    "       strftime(window_start + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,\n"
    "       count(*) >= 10 AS alert_trend\nFROM placed GROUP BY product_key, placed.window_start",
)

LATE_EVENTS_SQL = ENGAGEMENT_SQL.replace(
    "SELECT file, line_no, event_id,", "SELECT file, line_no, arrived_at, event_id,"
) + """
, ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY arrived_at, file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 30 SECOND AS watermark
  FROM engaged
)
SELECT file, line_no, product_key, date_trunc('minute', event_time) - to_minutes(k) AS window_start, watermark
FROM ordered, range(0, 5) AS r(k)
WHERE watermark IS NOT NULL AND date_trunc('minute', event_time) - to_minutes(k) + INTERVAL 5 MINUTE <= watermark
"""

SCAN_DAY_SQL = """
SELECT file, line_no, arrived_at, value FROM event_lines
WHERE CAST(arrived_at AS DATE) = DATE '2026-03-04' AND NOT starts_with(file, '_')
"""

DAILY_FACTS_SQL = PRODUCT_FACTS_SQL.replace(
    "FROM event_lines", "FROM (SELECT * FROM event_lines WHERE CAST(arrived_at AS DATE) = DATE '2026-03-04' AND NOT starts_with(file, '_'))"
)

PURCHASE_FUNNEL_SQL = PARSED_EVENTS_SQL + """
, e AS (SELECT product_id, user_id, action, event_timestamp AS t FROM events
        WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT product_id, user_id, min(t) AS t FROM e WHERE action = 'click' GROUP BY ALL),
a AS (SELECT e.product_id, e.user_id, min(e.t) AS t FROM e JOIN c USING (product_id, user_id)
      WHERE action = 'add_to_cart' AND e.t >= c.t GROUP BY ALL),
b AS (SELECT DISTINCT e.product_id, e.user_id, true AS paid FROM e JOIN a USING (product_id, user_id)
      WHERE action = 'checkout' AND e.t >= a.t)
SELECT product_id, count(*) AS clicked, count(a.t) AS carted, count(paid) AS bought,
       count(a.t) - count(paid) AS abandoned, 100.0 * count(paid) / count(*) AS conversion
FROM c LEFT JOIN a USING (product_id, user_id) LEFT JOIN b USING (product_id, user_id) GROUP BY product_id
"""
