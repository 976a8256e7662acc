"""Sessions of users from an event stream, as baskets of what each session held.

A session goes on until a user is quiet for longer than the gap.  It may stretch
over many micro-batches, and events may come in any order, so sessions stay open
and are joined whenever a batch brings events that lie close enough to them.

Each micro-batch reads the open sessions that the one before it left and writes
its own; if it runs again, it does so from the same sessions.  Before users are
brought together, their events are gathered into blocks as long as the gap.  All
events of a block belong to one session, so a user costs a few rows a day,
however busy they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketweave.functions.text import strip_unicode
from basketweave.operators.baskets import ITEMS, normalize_baskets
from basketweave.plans.batch import mine_rules
from basketweave.session import LevelStore, delete_folder
from basketweave.streaming.jobs import path_exists
from basketweave.streaming.sources import start_draining

SESSION_SCHEMA = "user string, start long, end long, items array<string>"
_MICROS = 1_000_000


def event_pieces(events: DataFrame, gap: int, user: str = "user_id", time: str = "ts", kind: str = "event_type") -> DataFrame:
    """Parts of sessions: what each user did within a block of ``gap`` microseconds.

    Events without a user, a time or a kind are left out.
    """
    rows = events.select(
        F.col(user).cast("string").alias("user"), F.unix_micros(F.col(time).cast("timestamp")).alias("at"), strip_unicode(F.col(kind)).alias("kind")
    ).dropna()
    blocks = rows.where(F.col("kind") != "").groupBy("user", F.floor(F.col("at") / gap).alias("block"))
    return blocks.agg(F.min("at").alias("start"), F.max("at").alias("end"), F.array_sort(F.collect_set("kind")).alias(ITEMS)).drop("block")


def join_pieces(pieces: DataFrame, gap: int) -> DataFrame:
    """Join the pieces of each user that are at most ``gap`` apart; the result has the same columns."""
    by_start = Window.partitionBy("user").orderBy("start", "end")
    quiet_since = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") - quiet_since > gap).cast("int"), F.lit(0))
    numbered = pieces.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_start))
    return numbered.groupBy("user", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(ITEMS)))).alias(ITEMS)
    ).drop("session")


@dataclass
class SessionKeeper:
    """Carries open sessions from one micro-batch to the next.

    Without ``late_hours`` every session stays open, so events may be late by
    any time.  With it, a session is settled once the newest event is later than
    its end by the gap and that many hours; it then moves to a table of its own
    and isn't read again, and what is later still opens a new session.
    """

    sessions_dir: str
    gap_hours: float = 8
    late_hours: float | None = None
    written: list[str] = field(default_factory=list)

    def open_path(self, batch_id: int) -> str:
        return f"{self.sessions_dir.rstrip('/')}/open/batch_id={batch_id}"

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark, gap = batch_df.sparkSession, round(self.gap_hours * 3600 * _MICROS)
        store = LevelStore()
        try:
            pieces = event_pieces(batch_df, gap)
            if batch_id:
                pieces = pieces.unionByName(spark.read.schema(SESSION_SCHEMA).parquet(self.open_path(batch_id - 1)))
            sessions, _ = store.save(join_pieces(pieces, gap), "sessions")
            settled = F.lit(False)
            if self.late_hours is not None:
                newest = sessions.agg(F.max("end")).first()[0] or 0
                settled = F.col("end") < newest - gap - round(self.late_hours * 3600 * _MICROS)
            sessions.where(settled).write.mode("overwrite").parquet(f"{self.sessions_dir.rstrip('/')}/settled/batch_id={batch_id}")
            sessions.where(~settled).write.mode("overwrite").parquet(self.open_path(batch_id))
        finally:
            store.release()
        # the batch before is committed, so what it started from is not needed any more
        self.written.append(self.open_path(batch_id))
        for path in self.written[:-2]:
            delete_folder(spark, path)
        self.written = self.written[-2:]


def start_session_stream(
    spark: SparkSession,
    events: DataFrame,
    sessions_dir: str,
    checkpoint_dir: str,
    gap_hours: float = 8,
    late_hours: float | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Turn a stream of ``events`` (``user_id, ts, event_type``) into sessions in ``sessions_dir``.

    A pause of exactly ``gap_hours`` doesn't end a session.  See
    :class:`SessionKeeper` for late events.  Reads what is waiting and stops, or
    goes on with ``continuous``.
    """
    writer = events.writeStream.foreachBatch(SessionKeeper(sessions_dir, gap_hours, late_hours)).option("checkpointLocation", checkpoint_dir)
    return start_draining(spark, writer, continuous)


def read_sessions(spark: SparkSession, sessions_dir: str) -> DataFrame:
    """``user, start, end, items`` of all sessions so far, open ones included; times are timestamps."""
    folder = sessions_dir.rstrip("/")
    if not path_exists(spark, f"{folder}/open"):
        found = spark.createDataFrame([], SESSION_SCHEMA)
    else:
        left = spark.read.schema(f"{SESSION_SCHEMA}, batch_id long").parquet(f"{folder}/open")
        newest = left.agg(F.max("batch_id")).first()[0]
        settled = spark.read.schema(SESSION_SCHEMA).parquet(f"{folder}/settled").drop("batch_id")
        found = left.where(F.col("batch_id") == newest).drop("batch_id").unionByName(settled)
    return found.withColumns({"start": F.timestamp_micros("start"), "end": F.timestamp_micros("end")})


def session_rules(spark: SparkSession, sessions_dir: str, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules between the kinds of events that sessions hold."""
    return mine_rules(normalize_baskets(read_sessions(spark, sessions_dir)), min_support, min_confidence)
