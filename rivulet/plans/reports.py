"""Reports on accounts, revenue and ingest quality over the stored message table.

Every function takes the session and the folder holding ``messages.parquet``
(or ``file_lines.parquet`` and ``blocked_words.parquet``), reads all of it and
returns a DataFrame.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators import events as E
from rivulet.operators import ordered as O
from rivulet.operators import sessions as S
from rivulet.operators import windows as W
from rivulet.operators import words as WD
from rivulet.plans.messages import quarantine_rejected_messages, revenue_events
from rivulet.session import checkpoint_root
from rivulet.sources.tables import read_table


def hour_of(ts: str) -> Column:
    """Start of the UTC hour that holds ``ts``."""
    return F.window(ts, "1 hour").start


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages", spread_scan=False)


def missing_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges absent from each topic partition: messages to fetch again."""
    return O.missing_ranges(_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records and the greatest lateness per sliding arrival window, to size the allowed lateness."""
    late = O.with_lateness(_records(spark, tables_dir))
    return (late.groupBy(F.window("timestamp", *W.EVENT_WINDOW).alias("w"))
            .agg(F.count("*").alias("records"), F.count(F.when(F.col("lateness_us") > 0, 1)).alias("late"),
                 F.max("lateness_us").alias("max_lateness_us"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "records", "late", "max_lateness_us"))


def daily_account_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's events and revenue per day, redelivered and retried messages counted once.

    Messages are the same if topic, key, payload and timestamp are.  A digest
    stands for the payload, so that payloads do not move.
    """
    same = ["topic", "key", "timestamp", "id", "revenue", F.unhex(F.sha2("value", 256)).alias("digest")]
    return (revenue_events(spark, tables_dir).select(*same).distinct()
            .groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day"), "id")
            .agg(F.count("*").alias("events"), *W.exact_sum_parts(F.col("revenue"), "revenue"))
            .select("day", "id", "events", W.finish_exact_sum("revenue")))


def hourly_tag_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue that go with each tag, hour by hour; an event counts once per distinct tag."""
    tags = F.explode(F.array_distinct("tags")).alias("tag")
    return (revenue_events(spark, tables_dir).select(hour_of("timestamp").alias("hour"), tags, "revenue")
            .where("tag is not null").groupBy("hour", "tag")
            .agg(F.count("*").alias("events"), *W.exact_sum_parts(F.col("revenue"), "revenue"))
            .select("hour", "tag", "events", W.finish_exact_sum("revenue")))


def quarantine_by_topic_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows and distinct records per topic, hour and reason, to alert on faulty producers."""
    by = ["topic", "hour", "reject_reason"]
    rows = quarantine_rejected_messages(spark, tables_dir).withColumn("hour", hour_of("timestamp"))
    return (rows.groupBy(*by, "partition", "offset").agg(F.count("*").alias("copies"))
            .groupBy(*by).agg(F.sum("copies").alias("rows"), F.count("*").alias("records")))


def purchase_attribution(spark: SparkSession, tables_dir: str, purchase: str = "purchase",
                         search: str = "search") -> DataFrame:
    """Every purchase with the same account's last search before it."""
    columns = [*E.RECORD_ID, "timestamp", "id", "name", "tags", "revenue"]
    events = revenue_events(spark, tables_dir).where(F.col("name").isin(purchase, search))
    events = events.select(*columns).dropDuplicates(E.RECORD_ID)
    order = ["timestamp", *E.RECORD_ID]
    searched = F.when((F.col("name") == search) & F.col("id").isNotNull(), F.struct(*order, "tags"))
    found = O.max_before(events, ["id"], order, searched, F.window("timestamp", "1 minute").start, "search")
    return found.where(F.col("name") == purchase).select(
        *E.RECORD_ID, "timestamp", "id", "revenue", F.col("search.timestamp").alias("search_timestamp"),
        F.col("search.topic").alias("search_topic"), F.col("search.tags").alias("search_tags"))


def account_velocity(spark: SparkSession, tables_dir: str, length: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Every event with its account's event count and revenue over the time up to it, for fraud rules."""
    events = revenue_events(spark, tables_dir).where("id is not null").select(*E.RECORD_ID, "timestamp", "id", "revenue")
    return O.account_velocity(events.dropDuplicates(E.RECORD_ID), length).select(
        *E.RECORD_ID, "timestamp", "id", "events", "revenue")


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far sessions get from page view to purchase, by the hour in which they start."""
    checkpoint_root(spark)
    events = revenue_events(spark, tables_dir).select(*E.RECORD_ID, "timestamp", "id", "name", "revenue")
    return S.funnel(events.where("id is not null").checkpoint())


def revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, active accounts and revenue by topic and hour, per topic, per hour and overall.

    Rows are added up per account first, so that distinct accounts are counted
    without keeping sets of them.
    """
    exact, rest = W.exact_sum_columns("revenue")
    sums = [F.sum(c).alias(c) for c in ("events", exact, rest)]
    accounts = (revenue_events(spark, tables_dir).groupBy("topic", hour_of("timestamp").alias("hour"), "id")
                .agg(F.count("*").alias("events"), *W.exact_sum_parts(F.col("revenue"), "revenue")))
    topic, hour, account = (F.col(c) for c in ("topic", "hour", "id"))
    levels = [[topic, hour, account], [topic, account], [hour, account], [account]]
    return (accounts.groupingSets(levels, topic, hour, account).agg(F.grouping_id().alias("level"), *sums)
            .groupBy("level", "topic", "hour").agg(F.count("id").alias("accounts"), *sums)
            .select("topic", "hour", "events", "accounts", W.finish_exact_sum("revenue")))


def price_percentiles(spark: SparkSession, tables_dir: str, sketch_size: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of sale prices per sliding window, within 1 % of the window's ranks."""
    sketch = F.kll_sketch_agg_double("price", sketch_size)
    share = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return (revenue_events(spark, tables_dir).where("price > 0").groupBy(F.window("timestamp", *W.EVENT_WINDOW).alias("w"))
            .agg(F.count("*").alias("events"), sketch.alias("sketch"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events",
                    share(0.5).alias("p50"), share(0.9).alias("p90"), share(0.99).alias("p99")))


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: frequent in it, and in few other files."""
    lines = read_table(spark, tables_dir, "file_lines")
    blocked = WD.blocklist(spark, read_table(spark, tables_dir, "blocked_words"))
    tokens = WD.tokenize(lines, keep=["path"]).where("token <> ''")
    counts = WD.drop_blocked(WD.count_words(tokens, by=["path"]), blocked)
    all_files = lines.select("path").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.round(F.col("count") * F.log(all_files / F.col("files")), 6)
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).where("score > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("path", "rank", "word", "count", "score"))
