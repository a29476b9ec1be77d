"""Whole-table queries over the Kafka message table.

Every function takes the session and the folder holding
``messages.parquet`` and returns a DataFrame; nothing is collected.
The windowed queries aggregate on ``timestamp``, the record's arrival
time, with the payload's ``id`` and ``time`` only as grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import events as E
from rivulet.operators import windows as W
from rivulet.operators.limits import preview_per_group
from rivulet.functions.text import double_text, int_text, list_text
from rivulet.sources.tables import read_table

#: Order that picks a group's representative event: arrival, then record id.
ARRIVAL_ORDER = ("timestamp", "topic", "partition", "offset")
EVENT_KEYS = ("id", "time")
RESULT_COLUMNS = ("window_start", "window_end", "id", "time", "name", "price",
                  "tags", "count", "revenue")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def screen_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with the first reason it cannot be decoded (null: accepted)."""
    return E.screen(_messages(spark, tables_dir)).select(*E.RECORD_ID, "reject_reason")


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages as typed events; an absent price stays null."""
    return (E.decode(E.screen(_messages(spark, tables_dir)))
            .select(*E.RECORD_ID, "timestamp", "id", "name", "price", "tags", "time"))


def default_missing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages' price with the revenue job's default for an absent key."""
    return (E.decode(E.screen(_messages(spark, tables_dir)), default_price=True)
            .select(*E.RECORD_ID, "price"))


def revenue_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events with the revenue job's price default, count and revenue."""
    return E.with_revenue(E.decode_messages(_messages(spark, tables_dir), default_price=True))


def event_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted event's count of 1 and revenue contribution."""
    return revenue_events(spark, tables_dir).select(
        *E.RECORD_ID, "id", "time", "count", "revenue")


def normalize_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag element of each accepted event, with its position."""
    events = E.decode_messages(_messages(spark, tables_dir)).select(*E.RECORD_ID, "tags")
    return E.explode_tags(events).select(*E.RECORD_ID, "pos", "tag")


def composite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two legacy text keys of each accepted event."""
    events = E.decode_messages(_messages(spark, tables_dir))
    return E.with_composite_keys(events).select(*E.RECORD_ID, "key_plain", "key_comma")


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted event once per 30 s window (sliding by 10 s) that holds it."""
    events = E.decode_messages(_messages(spark, tables_dir)).select(*E.RECORD_ID, "timestamp")
    return (W.with_sliding_window(events, "timestamp")
            .select(*E.RECORD_ID, "window_start", "window_end"))


def legacy_event_count_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding counts per run-together text key, collisions included."""
    events = E.with_composite_keys(E.decode_messages(_messages(spark, tables_dir)))
    return (W.window_aggregate(events, "timestamp", ["key_plain"], revenue=False)
            .select("window_start", "window_end", "key_plain", "count"))


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 30 s / 10 s counts per (id, time), as two integer keys."""
    events = E.decode_messages(_messages(spark, tables_dir))
    return W.window_aggregate(events, "timestamp", EVENT_KEYS, revenue=False)


def sliding_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding count and positive-price revenue per (id, time)."""
    return W.window_aggregate(revenue_events(spark, tables_dir), "timestamp", EVENT_KEYS)


def representative_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, price and tags of each window group's earliest event."""
    events = E.decode_messages(_messages(spark, tables_dir), default_price=True)
    agg = W.window_aggregate(events, "timestamp", EVENT_KEYS, revenue=False,
                             rep_order=ARRIVAL_ORDER)
    return W.unpack_representative(agg).select(
        "window_start", "window_end", "id", "time", "name", "price", "tags")


def window_results(events: DataFrame) -> DataFrame:
    """Final windowed revenue rows from revenue events (table or micro-batch)."""
    agg = W.window_aggregate(events, "timestamp", EVENT_KEYS, rep_order=ARRIVAL_ORDER)
    return W.unpack_representative(agg).select(*RESULT_COLUMNS)


def windowed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue job's result over the whole table, computed as one batch."""
    return window_results(revenue_events(spark, tables_dir))


def render_lines(results: DataFrame) -> DataFrame:
    """One text line per result row, in the legacy record format.

    ``UserAggregate [getRevenue()=R, getCount()=C, getId()=I, getName()=N,
    getPrice()=P, getTags()=G, getTime()=X]`` with nulls written ``null``;
    no class name or identity hash.
    """
    line = F.concat(
        F.lit("UserAggregate [getRevenue()="), double_text(F.col("revenue")),
        F.lit(", getCount()="), int_text(F.col("count")),
        F.lit(", getId()="), int_text(F.col("id")),
        F.lit(", getName()="), F.coalesce(F.col("name"), F.lit("null")),
        F.lit(", getPrice()="), double_text(F.col("price")),
        F.lit(", getTags()="), list_text(F.col("tags")),
        F.lit(", getTime()="), int_text(F.col("time")),
        F.lit("]"))
    return results.select("window_start", "id", "time", line.alias("line"))


def export_lines(results: DataFrame, path: str) -> None:
    """Write the text line of every result row to UTF-8 files in a new folder."""
    render_lines(results).select("line").write.text(path)


def render_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed revenue results rendered as text lines."""
    return render_lines(windowed_revenue(spark, tables_dir))


def event_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` result rows of each window, unranked."""
    return preview_per_group(windowed_revenue(spark, tables_dir), ["window_start"], n,
                             ["id", "time"])


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct records per topic and reject reason (null: accepted).

    Distinct records are counted per (topic, reason, partition, offset)
    first, with map side combining, and then counted per (topic, reason).
    """
    screened = E.screen(_messages(spark, tables_dir)).select(
        "topic", "reject_reason", "partition", "offset")
    per_record = (screened.groupBy("topic", "reject_reason", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_copies")))
    return per_record.groupBy("topic", "reject_reason").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("records"))


def batch_totals(screened: DataFrame, interval: str = W.EVENT_BATCH) -> DataFrame:
    """Messages, accepted, rejected and revenue per tumbling arrival batch."""
    revenue = E.screened_revenue()
    return (screened
            .groupBy(W.batch_end("timestamp", interval).alias("batch_time"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("reject_reason").alias("rejected"),
                 *W.exact_sum_parts(revenue, "revenue"))
            .select("batch_time", "messages",
                    (F.col("messages") - F.col("rejected")).alias("accepted"),
                    "rejected", W.finish_exact_sum("revenue")))


def batch_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2-second arrival batch: messages, accepted, rejected, revenue."""
    return batch_totals(E.screen(_messages(spark, tables_dir)))


def approx_distinct_ids_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and estimated distinct ids per sliding window."""
    events = E.decode_messages(_messages(spark, tables_dir)).select("timestamp", "id")
    return (W.approx_distinct_per_window(events, "timestamp", "id")
            .withColumnRenamed("distinct_est", "distinct_ids_est"))


def quarantined(screened: DataFrame) -> DataFrame:
    """Rejected rows with their reason and raw bytes."""
    return E.rejected(screened).select(*E.RECORD_ID, "timestamp", "key", "value",
                                       "reject_reason")


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that cannot be decoded, with reason and raw bytes."""
    return quarantined(E.screen(_messages(spark, tables_dir)))


def sliding_revenue_of(events: DataFrame, ts: str, length: str = W.EVENT_WINDOW[0],
                       slide: str = W.EVENT_WINDOW[1], revenue: bool = True) -> DataFrame:
    """Sliding count (and revenue) per (id, time) of already decoded events.

    ``events`` has ``ts``, ``id``, ``time`` and, for revenue, ``price``;
    ``window_end_s`` is the window end in epoch seconds.
    """
    rows = E.with_revenue(events) if revenue else events
    agg = W.window_aggregate(rows, ts, EVENT_KEYS, length, slide, revenue=revenue)
    return agg.select(F.unix_seconds("window_end").alias("window_end_s"), "id", "time",
                      "count", *(["revenue"] if revenue else []))


def revenue_windows_of(messages: DataFrame, ts: str, order: tuple[str, ...],
                       length: str = W.EVENT_WINDOW[0],
                       slide: str = W.EVENT_WINDOW[1]) -> DataFrame:
    """The full revenue job over JSON messages with any arrival column and order.

    Messages are screened and decoded with the price default; the
    representative is first by ``order`` and then by name, price and tags.
    """
    events = E.with_revenue(E.decode_messages(messages, default_price=True))
    agg = W.window_aggregate(events, ts, EVENT_KEYS, length, slide, rep_order=order)
    return W.unpack_representative(agg).select(
        F.unix_seconds("window_end").alias("window_end_s"), "id", "time", "name", "price",
        "tags", "count", "revenue")
