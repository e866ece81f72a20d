"""Saved lists as a stream: per-user keyed state with a 24-hour event-time timeout.

The rules are those of ``tessera.plans.lists.SavedList``. Each micro-batch
emits, for every user it touched, a full snapshot of that user's list (an
empty marker row when the list is empty) and the refusals; the sink keeps the
latest snapshot per user. A user's state is dropped once the watermark passes
the list's expiry, so state holds only lists that can still change.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.lists import SavedList
from tessera.session import use_utc
from tessera.sources.jsonl import path_exists
from tessera.sources.keyed_store import write_batch

EVENT_SCHEMA = "user STRING, seq BIGINT, ts TIMESTAMP, op STRING, id STRING"
OUTPUT_SCHEMA = (
    "user string, kind string, id string, position int, added_at timestamp, seq bigint, reason string, "
    "expires timestamp, last_seq bigint"
)
STATE_SCHEMA = "items string, expires timestamp, last_seq bigint"


def list_events_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _encode(lst: SavedList) -> str:
    return json.dumps([[i, a.isoformat(), s] for i, (a, s) in lst.items.items()])


def _decode(text: str | None, expires) -> SavedList:
    items = {i: (pd.Timestamp(a), s) for i, a, s in json.loads(text or "[]")}
    return SavedList(items, None if expires is None or pd.isna(expires) else pd.Timestamp(expires))


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (user,) = key
    cols = ["user", "kind", "id", "position", "added_at", "seq", "reason", "expires", "last_seq"]
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame([(user, "empty", None, None, None, None, None, None, None)], columns=cols)
        return
    items, expires, last_seq = state.get if state.exists else (None, None, -1)
    lst = _decode(items, expires)
    last_seq = -1 if last_seq is None else int(last_seq)
    out = []
    events = pd.concat(list(batches)).sort_values("seq")
    for row in events.itertuples(index=False):
        if row.seq <= last_seq:
            continue
        last_seq = int(row.seq)
        reason = lst.apply(row.ts, row.op, row.id, bool(row.known), row.seq)
        if reason:
            out.append((user, "refusal", row.id, None, None, row.seq, reason, None, None))
    snapshot = lst.as_of(None)
    for id_, pos, added, seq in snapshot:
        out.append((user, "item", id_, pos, added, seq, None, lst.expires, last_seq))
    if not snapshot:
        out.append((user, "empty", None, None, None, None, None, lst.expires, last_seq))
    state.update((_encode(lst), lst.expires, last_seq))
    if lst.expires is not None:
        expires = lst.expires if lst.expires.tzinfo else lst.expires.tz_localize("UTC")
        expires_ms = int(expires.timestamp() * 1000)
        if expires_ms > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(expires_ms)
    yield pd.DataFrame(out, columns=cols)


def maintain_lists(events: DataFrame, questions: DataFrame, sink: str, checkpoint: str, late_by: str = "1 hour") -> StreamingQuery:
    """Start the keyed-state query; snapshots and refusals land in ``sink`` per micro-batch.

    Events may arrive up to ``late_by`` behind the newest event of any user; older ones are dropped.
    """
    known = questions.select("id").distinct().withColumn("known", F.lit(True))
    flagged = events.join(known, "id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    keyed = flagged.withWatermark("ts", late_by).groupBy("user").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return keyed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_lists(spark: SparkSession, sink: str, as_of) -> DataFrame:
    """Each user's latest snapshot as of ``as_of`` (lists expired by then are empty)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], "user string, id string, position int, added_at timestamp")
    snaps = spark.read.parquet(sink).filter(F.col("kind") != "refusal")
    last = snaps.groupBy("user").agg(F.max("batch").alias("batch"))
    latest = snaps.join(last, ["user", "batch"])
    alive = latest.filter((F.col("kind") == "item") & (F.col("expires").isNull() | (F.col("expires") > F.lit(as_of))))
    return alive.select("user", "id", "position", "added_at")


def refusals(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).filter(F.col("kind") == "refusal").select("user", "seq", "id", "reason")
