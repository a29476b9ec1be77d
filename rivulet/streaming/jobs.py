"""Checkpointed streaming jobs.

Each ``start_*`` function takes a streaming DataFrame from
:mod:`rivulet.sources`, an output folder and a checkpoint folder, and
returns the running :class:`~pyspark.sql.streaming.StreamingQuery`.  The
matching ``read_*`` functions read the result tables back.

The jobs keep their running results in tables rather than in the state
store.  Every micro-batch is aggregated on its own, with map side
combining, and stores its partial rows; readers add them up by key
(:mod:`rivulet.streaming.sinks`).  Counts, sums and the "earliest event"
choice are associative, so results are exact however late a record
arrives, and a retried batch changes nothing.  Restarting on the same
checkpoint folder resumes from the committed source offsets.  A new
checkpoint over existing output is refused unless ``overwrite=True``, which
starts over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rivulet.operators import events as E
from rivulet.operators import windows as W
from rivulet.operators import words as WD
from rivulet.operators.limits import preview_per_group
from rivulet.plans.messages import ARRIVAL_ORDER, EVENT_KEYS, RESULT_COLUMNS, quarantined
from rivulet.session import persist_by_size
from rivulet.sources.files import text_directory_stream
from rivulet.sources.tables import spread
from rivulet.streaming import sinks
from rivulet.streaming.sinks import ResultTable, RunWriter

BatchHook = Callable[[int], None]

_WINDOW = "window_start timestamp, window_end timestamp, id long, time long, count long"
_RECORD = "topic string, partition int, offset long, timestamp timestamp"
_EVENT = "name string, price double, tags array<string>"
_WINDOW_KEYS = ("window_start", "window_end", *EVENT_KEYS)
WINDOW_COUNTS = ResultTable("window_counts", _WINDOW, _WINDOW_KEYS, sums=("count",))
#: One row per key and pane, not per window; starts, length and slide in microseconds.
WINDOW_PANES = ResultTable(
    "window_panes",
    f"first_start long, last_start long, length long, slide long, id long, time long, count long, "
    f"_revenue_exact {W.EXACT_SUM_TYPE}, _revenue_rest double, "
    f"rep struct<timestamp: timestamp, topic: string, partition: int, offset: long, "
    f"name: string, price: double, tags: array<string>>")
QUARANTINE = ResultTable("quarantine", f"{_RECORD}, key binary, value binary, reject_reason string")
EVENTS = ResultTable("events", f"{_RECORD}, id long, {_EVENT}, time long")

FILE_COUNTS = ResultTable("file_counts", "batch_time timestamp, word string, count long",
                          ("batch_time", "word"), sums=("count",))
#: Every batch time has a row without a word as well.
KEPT = ResultTable("kept", FILE_COUNTS.schema, FILE_COUNTS.keys, FILE_COUNTS.sums, by_hour="batch_time")
METRICS = ResultTable("metrics", "batch_time timestamp, lines long, tokens long, dropped long",
                      ("batch_time",), sums=("lines", "tokens", "dropped"))
REPORTS = ResultTable("reports", "batch_time timestamp, n_pairs long, report string")


def start_batches(stream: DataFrame, process, checkpoint_dir: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` on every micro-batch; by default over what is there now, then stop."""
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# -- windowed event jobs -----------------------------------------------------

def start_event_window_job(messages: DataFrame, out_dir: str, checkpoint_dir: str,
                           revenue: bool = True, keep_events: bool = False,
                           length: str = W.EVENT_WINDOW[0], slide: str = W.EVENT_WINDOW[1],
                           overwrite: bool = False, trigger: dict | None = None,
                           on_batch_written: BatchHook | None = None,
                           name: str | None = None) -> StreamingQuery:
    """Screen, decode and aggregate a message stream into sliding-window results.

    Its results have one row per window and (id, time) with its ``count``, and
    with ``revenue=True`` also positive-price ``revenue`` and the earliest event's
    ``name``, ``price``, ``tags`` (:func:`read_event_windows`); it also stores rejected
    messages with reason and raw bytes (:func:`read_quarantine`); and with
    ``keep_events=True`` the decoded events (:func:`read_events`).
    """
    out = RunWriter(messages.sparkSession, out_dir, checkpoint_dir, overwrite)

    def process(raw: DataFrame, batch_id: int) -> None:
        # Screened anew for each table: a kept batch would hold all payloads, several times as large once parsed.
        batch = E.screen(spread(raw))
        out.write(quarantined(batch), QUARANTINE, batch_id)
        if keep_events:
            out.write(E.decode(batch), EVENTS, batch_id)
        events = E.with_revenue(E.public(E.decode(batch, default_price=revenue)))
        if revenue:
            out.write(W.pane_aggregate(events, "timestamp", EVENT_KEYS, length, slide, ARRIVAL_ORDER),
                      WINDOW_PANES, batch_id)
        else:
            out.write(W.window_aggregate(events, "timestamp", EVENT_KEYS, length, slide, revenue=False),
                      WINDOW_COUNTS, batch_id)
        out.finish(batch_id)
        if on_batch_written:
            on_batch_written(batch_id)

    return start_batches(messages, process, checkpoint_dir, trigger, name)


def read_event_windows(spark: SparkSession, out_dir: str, revenue: bool = True) -> DataFrame:
    """Current window results of :func:`start_event_window_job`."""
    if not revenue:
        return sinks.read_table(spark, out_dir, WINDOW_COUNTS)
    rows = W.merge_panes(sinks.read_table(spark, out_dir, WINDOW_PANES), EVENT_KEYS)
    return W.unpack_representative(rows).select(*RESULT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected messages with reason, raw bytes and the ``batch_id`` that met them."""
    return sinks.read_table(spark, out_dir, QUARANTINE, keep_batch=True)


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Decoded events of a job that ran with ``keep_events=True``."""
    return sinks.read_table(spark, out_dir, EVENTS)


def preview_event_windows(spark: SparkSession, out_dir: str, rows: int = 10) -> DataFrame:
    """Up to ``rows`` current revenue results of each window."""
    return preview_per_group(read_event_windows(spark, out_dir), ["window_start"], rows, ["id", "time"])


# -- word count jobs -----------------------------------------------------------

def start_file_word_count_job(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                              interval: str = W.FILE_BATCH, overwrite: bool = False,
                              trigger: dict | None = None,
                              on_batch_written: BatchHook | None = None,
                              name: str | None = None) -> StreamingQuery:
    """Per-batch word counts of files arriving in a directory.

    ``lines`` has ``file_mtime, line`` (see
    :func:`rivulet.sources.files.text_directory_stream`).  A file belongs to
    the ``interval`` bucket of its modification time; files of one bucket
    that arrive in different micro-batches add up (:func:`read_word_counts`).
    """
    out = RunWriter(lines.sparkSession, out_dir, checkpoint_dir, overwrite)

    def process(batch: DataFrame, batch_id: int) -> None:
        labelled = W.with_batch_time(spread(batch), "file_mtime", interval)
        out.write(WD.count_words(WD.tokenize(labelled, keep=["batch_time"])), FILE_COUNTS, batch_id)
        out.finish(batch_id)
        if on_batch_written:
            on_batch_written(batch_id)

    return start_batches(lines, process, checkpoint_dir, trigger, name)


def count_words_in_directory(spark: SparkSession, directory: str, out_dir: str, checkpoint_dir: str,
                             start_ts: str | None = None, **options) -> StreamingQuery:
    """Watch ``directory`` and count the words of files modified at or after ``start_ts``.

    ``options`` are those of :func:`start_file_word_count_job`.
    """
    return start_file_word_count_job(text_directory_stream(spark, directory, start_ts),
                                     out_dir, checkpoint_dir, **options)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_table(spark, out_dir, FILE_COUNTS)


def preview_word_counts(spark: SparkSession, out_dir: str, rows: int = 100) -> DataFrame:
    """Up to ``rows`` current word counts of each batch."""
    return preview_per_group(read_word_counts(spark, out_dir), ["batch_time"], rows, ["word"])


def start_recoverable_word_count_job(lines: DataFrame, blocked: DataFrame, out_dir: str,
                                     checkpoint_dir: str, interval: str = W.SOCKET_BATCH,
                                     overwrite: bool = False, trigger: dict | None = None,
                                     on_batch_written: BatchHook | None = None,
                                     name: str | None = None) -> StreamingQuery:
    """Blocklist word count per receive-time batch, restartable from its checkpoint.

    ``lines`` has ``recv_ts, line``; ``blocked`` a ``word`` column.  Stores
    the counts of words not on the blocklist (:func:`read_kept_counts`),
    lines, tokens and dropped words of every batch holding a line
    (:func:`read_dropped_totals` adds the running total), and one ``Counts at
    time <ms> ms [...]`` line per batch (:func:`read_reports`), written anew
    when late lines reach a batch.
    """
    spark = lines.sparkSession
    out = RunWriter(spark, out_dir, checkpoint_dir, overwrite)
    block = WD.blocklist(spark, blocked)

    def process(batch: DataFrame, batch_id: int) -> None:
        labelled = W.with_batch_time(spread(batch), "recv_ts", interval)
        tokens = persist_by_size(WD.flagged_tokens(labelled, block))
        metrics = persist_by_size(WD.batch_metrics(tokens))
        kept = tokens.where(F.col("token").isNotNull() & ~F.col("blocked")).withColumnRenamed("token", "word")
        times = metrics.select("batch_time", F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("count"))
        out.write(kept.select(*times.columns).unionByName(times), KEPT, batch_id)
        out.write(metrics, METRICS, batch_id)
        hours = [r[0] for r in metrics.select(sinks.hour_number("batch_time")).distinct().collect()]
        so_far = sinks.read_hours(spark, out_dir, KEPT, out.run, hours) if hours else times
        out.write(WD.report_lines(so_far.where("word is not null"), metrics), REPORTS, batch_id)
        out.finish(batch_id)
        metrics.unpersist()
        tokens.unpersist()
        if on_batch_written:
            on_batch_written(batch_id)

    return start_batches(lines, process, checkpoint_dir, trigger, name)


def read_kept_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_table(spark, out_dir, KEPT).where("word is not null")


def read_dropped_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_time, dropped, dropped_total`` from the metrics table."""
    metrics = sinks.read_table(spark, out_dir, METRICS)
    return WD.running_total(metrics.select("batch_time", "dropped"), "batch_time", "dropped",
                            "dropped_total")


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest report line of every batch."""
    rows = sinks.read_table(spark, out_dir, REPORTS, keep_batch=True)
    newest = F.max_by(F.struct("n_pairs", "report"), "batch_id").alias("newest")
    return rows.groupBy("batch_time").agg(newest).select("batch_time", "newest.*")


# -- landing jobs ----------------------------------------------------------------

def start_line_landing(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a line stream to a Parquet table with the exactly-once file sink.

    The sink's own log records which files each batch committed, so a
    restart neither loses nor repeats a line.
    """
    writer = (lines.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_socket_landing(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Land received lines; a live feed without ``seq`` is numbered in receive order.

    Spark deals the lines of a socket's micro-batch over its default number of
    partitions in turn, so a line's place there gives its place in the feed.
    """
    if "seq" in lines.columns:
        return start_line_landing(lines.select("seq", "recv_ts", "line"), out_dir,
                                  checkpoint_dir, trigger, name)
    partitions = lines.sparkSession.sparkContext.defaultParallelism

    def process(batch: DataFrame, batch_id: int) -> None:
        place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) * partitions + F.spark_partition_id()
        (batch.select((place + (batch_id << 32)).alias("seq"), "recv_ts", "line")
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}"))

    return start_batches(lines, process, checkpoint_dir, trigger, name)


def read_landed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.parquet(out_dir)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def start_kafka_landing(messages: DataFrame, out_dir: str, checkpoint_dir: str,
                        offsets_per_slot: int = 10_000_000, trigger: dict | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Land Kafka records once each, dropping redelivered copies.

    A record is identified by (topic, partition, offset).  The table is
    partitioned into slots of ``offsets_per_slot`` offsets of one topic
    partition, so a batch probes only the slots its records fall in.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        _insert_records(batch, out_dir, offsets_per_slot)

    return start_batches(messages, process, checkpoint_dir, trigger, name)


def _insert_records(records: DataFrame, path: str, offsets_per_slot: int) -> None:
    slot = F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"),
                       F.floor(F.col("offset") / offsets_per_slot).cast("string"))
    sinks.insert_new(records.withColumn("slot", slot), path, E.RECORD_ID, "slot", "offset")


def replay_quarantine(quarantine: DataFrame, events_path: str, offsets_per_slot: int = 10_000_000) -> DataFrame:
    """Add quarantined messages whose only fault is numbers sent as text to a table of decoded events.

    Returns the rows that stay in quarantine.  Each record is added once, also
    when it is quarantined in several copies or replayed again
    (:func:`read_replayed_events`).
    """
    replayed = E.replay(quarantine)
    events = E.decode(replayed).select(*StructType.fromDDL(EVENTS.schema).names)
    _insert_records(events, events_path, offsets_per_slot)
    return E.rejected(replayed).select(*quarantine.columns)


def read_replayed_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The events that :func:`replay_quarantine` added."""
    return spark.read.schema(EVENTS.schema).parquet(events_path)


def read_landed_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType")
