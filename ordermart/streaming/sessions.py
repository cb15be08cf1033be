"""Sessions of users' events, kept up to date however late an event comes.

Stored are the stretches of activity within each user's hour, at most two for a gap of half an hour. New events
change only the stretches of their own hours, so a micro-batch rewrites only the days that it
touches. Sessions are the stretches joined over the borders of hours, computed when they are read; a late event
that fills a gap thus joins two sessions without anything else being rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.warehouse import Warehouse
from .epochs import EpochState

STRETCHES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
                          T.StructField("session_end", T.TimestampNTZType()), T.StructField("events", T.LongType())])
STATE = "event_sessions"


def joined_stretches(stretches: DataFrame, keys: list, gap_seconds: int) -> DataFrame:
    """Stretches of the same ``keys`` joined where one begins at most the gap after all earlier ones end."""
    ordered = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    ended = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("session_start") > ended + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    numbered = stretches.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_nth", F.sum("_new").over(ordered))
    return numbered.groupBy(*keys, "_nth").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                               F.sum("events").alias("events")).drop("_nth")


def hourly_stretches(stretches: DataFrame, gap_seconds: int) -> DataFrame:
    hour = F.date_trunc("hour", "session_start").cast("timestamp_ntz")
    return joined_stretches(stretches.withColumn("hour", hour), ["user_id", "hour"], gap_seconds)


def start_event_sessions(events: DataFrame, warehouse: Warehouse, checkpoint: str, gap_seconds: int = 1800,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``events`` (event_id, ts, user_id), which may come in any order and more than
    once. Rows without a time or user are left out. ``event_sessions`` reads the sessions."""
    state = EpochState(warehouse, STATE)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        held = state.before(epoch_id)
        moments = batch.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("events"))
        new = hourly_stretches(moments.select("user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), "events"),
                               gap_seconds).persist()
        try:
            days = [str(r["day"]) for r in new.select(F.to_date("hour").alias("day")).distinct().collect()]
            entries = dict(held)
            if days:
                stored = [held[day] for day in days if day in held]
                rows = new.select(*STRETCHES.names)
                if stored:
                    rows = rows.unionByName(warehouse.spark.read.schema(STRETCHES).parquet(*stored))
                folder = warehouse.new_folder(STATE, "days")
                hourly_stretches(rows, gap_seconds).select(*STRETCHES.names, F.to_date("hour").alias("day")).repartition(
                    "day", F.pmod(F.xxhash64("user_id"), F.lit(SPREAD))).write.partitionBy("day").parquet(folder)
                entries |= {day: f"{folder}/day={day}" for day in days}
            state.publish(epoch_id, entries)
        finally:
            new.unpersist()

    once = events.select("event_id", "ts", "user_id").dropna(subset=["ts", "user_id"]).dropDuplicates()
    writer = once.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: Files that a large day is written to at most.
SPREAD = 64


def event_sessions(warehouse: Warehouse, gap_seconds: int = 1800) -> DataFrame:
    """The sessions by all events so far: user_id, session_start, session_end, events."""
    days = {day: path for day, path in warehouse.current(STATE).items() if not day.startswith("_")}
    if not days:
        return warehouse.spark.createDataFrame([], STRETCHES)
    stored = warehouse.spark.read.schema(STRETCHES).parquet(*days.values())
    return joined_stretches(stored, ["user_id"], gap_seconds)
