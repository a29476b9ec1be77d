"""Checkpointed jobs on what users do: sessions, market segments, alerts and rising words.

Like the jobs in :mod:`rivulet.streaming.jobs`, each micro-batch stores rows
that add up with those of other batches.  A late event is therefore never lost:
it can join two sessions, or turn a sign-up into an alert, long after both.
The ``write_*`` functions store the current results as a table of their own.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import events as E
from rivulet.operators import sessions as S
from rivulet.operators import windows as W
from rivulet.operators import words as WD
from rivulet.operators.ordered import followed_by
from rivulet.sources.tables import spread
from rivulet.streaming import sinks
from rivulet.streaming.jobs import read_word_counts, start_batches
from rivulet.streaming.sinks import ResultTable, RunWriter

_REVENUE = f"_revenue_exact {W.EXACT_SUM_TYPE}, _revenue_rest double"
CELLS = ResultTable("session_cells", f"id long, cell timestamp, first timestamp, last timestamp, events long, {_REVENUE}",
                    ("id", "cell"), sums=("events", *W.exact_sum_columns("revenue")), mins=("first",), maxs=("last",))
SEGMENTS = ResultTable("segment_windows", f"window_end timestamp, segment string, count long, {_REVENUE}",
                       ("window_end", "segment"), sums=("count", *W.exact_sum_columns("revenue")))
INSTANTS = ResultTable("instants", "user_id long, ts timestamp, kind string", ("user_id", "ts", "kind"))


def _start(stream: DataFrame, table: ResultTable, partial, out_dir: str, checkpoint_dir: str,
           overwrite: bool, trigger: dict | None) -> StreamingQuery:
    """Store ``partial(batch)`` of every micro-batch in ``table``."""
    out = RunWriter(stream.sparkSession, out_dir, checkpoint_dir, overwrite)

    def process(batch: DataFrame, batch_id: int) -> None:
        out.write(partial(spread(batch)), table, batch_id)
        out.finish(batch_id)

    return start_batches(stream, process, checkpoint_dir, trigger)


def start_session_job(messages: DataFrame, out_dir: str, checkpoint_dir: str, overwrite: bool = False,
                      trigger: dict | None = None) -> StreamingQuery:
    """Group the accepted events of a message stream into sessions per ``id`` (:func:`read_sessions`)."""
    def cells(batch: DataFrame) -> DataFrame:
        return S.session_cells(E.with_revenue(E.decode_messages(batch, default_price=True)))

    return _start(messages, CELLS, cells, out_dir, checkpoint_dir, overwrite, trigger)


def read_sessions(spark: SparkSession, out_dir: str, gap: timedelta = S.GAP) -> DataFrame:
    """Current sessions, which end at a pause longer than ``gap`` (a minute or more)."""
    return S.sessions(sinks.read_table(spark, out_dir, CELLS), gap)


def write_sessions(spark: SparkSession, out_dir: str, path: str, gap: timedelta = S.GAP) -> None:
    """Store the current sessions in a new Parquet table."""
    read_sessions(spark, out_dir, gap).write.parquet(path)


def start_segment_job(events: DataFrame, customers_path: str, out_dir: str, checkpoint_dir: str,
                      length: str = W.EVENT_WINDOW[0], slide: str = W.EVENT_WINDOW[1], key: str = "c_custkey",
                      segment: str = "c_mktsegment", overwrite: bool = False,
                      trigger: dict | None = None) -> StreamingQuery:
    """Event count and revenue per sliding window and market segment (:func:`read_segments`).

    ``events`` has ``arrival``, ``id`` and ``price``.  The segment comes from
    the Parquet file ``customers_path``, which each micro-batch reads anew; it
    is null for an event whose customer is not there.  A customer listed twice
    has the first segment by name, so no event is multiplied.  Events are added
    up per customer before they meet the file.
    """
    exact, rest = W.exact_sum_columns("revenue")

    def totals(batch: DataFrame) -> DataFrame:
        customers = (batch.sparkSession.read.parquet(customers_path).where(F.col(key).isNotNull())
                     .groupBy(F.col(key).alias("id")).agg(F.min(segment).alias("segment")))
        windows = W.window_aggregate(E.with_revenue(batch), "arrival", ["id"], length, slide, partial_sums=True)
        return (windows.join(customers, "id", "left").groupBy("window_end", "segment")
                .agg(F.sum("count").alias("count"), F.sum(exact).alias(exact), F.sum(rest).alias(rest)))

    return _start(events, SEGMENTS, totals, out_dir, checkpoint_dir, overwrite, trigger)


def read_segments(spark: SparkSession, out_dir: str) -> DataFrame:
    """``window_end_s`` (epoch seconds), ``segment, count, revenue``."""
    return sinks.read_table(spark, out_dir, SEGMENTS).select(
        F.unix_seconds("window_end").alias("window_end_s"), "segment", "count", W.finish_exact_sum("revenue"))


def start_alert_job(events: DataFrame, out_dir: str, checkpoint_dir: str, kinds: tuple[str, str] = ("signup", "error"),
                    overwrite: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Remember when each user signed up and met errors (:func:`read_alerts`).

    ``events`` has ``ts`` (UTC), ``user_id`` and ``event_type``; rows without
    time or user are left out.
    """
    def instants(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("event_type").isin(*kinds) & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
                .select("user_id", F.col("ts").cast("timestamp").alias("ts"), F.col("event_type").alias("kind"))
                .distinct())

    return _start(events, INSTANTS, instants, out_dir, checkpoint_dir, overwrite, trigger)


def read_alerts(spark: SparkSession, out_dir: str, within: timedelta = timedelta(hours=1),
                kinds: tuple[str, str] = ("signup", "error")) -> DataFrame:
    """Sign-ups that an error of the same user follows ``within`` a time, with the first one and their number."""
    found = followed_by(sinks.read_table(spark, out_dir, INSTANTS), *kinds, within)
    return found.select("user_id", F.col("ts").alias("signup_ts"), F.col("first_ts").alias("first_error_ts"),
                        F.col("followers").alias("errors"))


def write_alerts(spark: SparkSession, out_dir: str, path: str, within: timedelta = timedelta(hours=1)) -> None:
    """Store the current alerts in a new Parquet table."""
    read_alerts(spark, out_dir, within).write.parquet(path)


def rising_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words of each hour whose count rose most against the hour before.

    ``counts`` has ``hour, word, count``.  Each count meets the one of the next
    hour in an aggregation, so an hour without lines counts as 0.
    """
    hours = counts.select("word", F.inline(F.array(
        F.struct("hour", F.col("count"), F.lit(0).cast("long").alias("previous")),
        F.struct((F.col("hour") + F.expr("interval 1 hour")).alias("hour"), F.lit(0).cast("long").alias("count"),
                 F.col("count").alias("previous")))))
    best = Window.partitionBy("hour").orderBy(F.desc("rise"), "word")
    return (hours.groupBy("hour", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
            .withColumn("rise", F.col("count") - F.col("previous")).where("rise > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("hour", "word", "count", "previous", "rise", "rank"))


def read_rising_words(spark: SparkSession, out_dir: str, blocked: DataFrame, k: int = 100) -> DataFrame:
    """Rising words of a word count job that ran with an ``interval`` of 1 hour, without blocked ones."""
    counts = WD.drop_blocked(read_word_counts(spark, out_dir), WD.blocklist(spark, blocked))
    return rising_words(counts.withColumn("hour", F.col("batch_time") - F.expr("interval 1 hour")), k)


def write_rising_words(spark: SparkSession, out_dir: str, blocked: DataFrame, path: str, k: int = 100) -> None:
    """Store the current rising words in new Parquet files."""
    read_rising_words(spark, out_dir, blocked, k).write.parquet(path)
