"""Word counting over line rows: tokens, per-batch counts, blocklist, metrics.

Lines carry a ``batch_time`` label (see
:func:`rivulet.operators.windows.with_batch_time`); counts never carry over
between batches.  Aggregations combine map side before their shuffle, so
a very frequent word ("a" is the most common token) or a batch holding a
third of all lines is reduced per partition first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import split_tokens
from rivulet.operators.windows import approx_distinct
from rivulet.session import checkpoint_root

#: The default blocklist of the recoverable word count.
DEFAULT_BLOCKLIST = ("a", "b", "c")


def tokenize(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``*keep, pos`` (1-based) and ``token``."""
    return (lines
            .select(*keep, F.posexplode(split_tokens(F.col(line))).alias("pos", "token"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def count_words(tokens: DataFrame, by: Sequence[str] = ("batch_time",),
                token: str = "token") -> DataFrame:
    """``*by, word, count``: occurrences of each token per group."""
    return (tokens.groupBy(*by, F.col(token).alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def blocklist(spark_or_df, words: Sequence[str] | DataFrame = DEFAULT_BLOCKLIST) -> DataFrame:
    """A one-column ``word`` DataFrame of distinct blocked words.

    Accepts a DataFrame with a ``word`` column (repeated entries are
    harmless) or a list of words.
    """
    if isinstance(words, DataFrame):
        return words.select("word").where(F.col("word").isNotNull()).distinct()
    spark = spark_or_df if not isinstance(spark_or_df, DataFrame) else spark_or_df.sparkSession
    return spark.createDataFrame([(w,) for w in dict.fromkeys(words)], "word string")


def flag_blocked(counts: DataFrame, blocked: DataFrame, word: str = "word") -> DataFrame:
    """Add ``blocked``: whether the word equals a blocked word (exact, case-sensitive)."""
    flags = blocked.select(F.col("word").alias("_blocked_word")).withColumn("_hit", F.lit(True))
    joined = counts.join(flags, F.col(word) == F.col("_blocked_word"), "left")
    return (joined.withColumn("blocked", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_blocked_word", "_hit"))


def drop_blocked(counts: DataFrame, blocked: DataFrame, word: str = "word") -> DataFrame:
    """Rows whose word is not blocked; an anti join against the blocklist."""
    right = blocked.select(F.col("word").alias("_blocked_word"))
    return counts.join(right, F.col(word) == F.col("_blocked_word"), "left_anti")


def flagged_tokens(lines: DataFrame, blocked: DataFrame) -> DataFrame:
    """``batch_time, token, count, lines, blocked`` of labelled lines, in one pass.

    ``lines`` counts a line at its first token.  A line without tokens counts
    at the null token, so every batch holding a line has a row.
    """
    exploded = lines.select(
        "batch_time",
        F.posexplode_outer(split_tokens(F.col("line"))).alias("pos", "token"))
    per_token = exploded.groupBy("batch_time", "token").agg(
        F.count("token").alias("count"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("lines"))
    return flag_blocked(per_token, blocked, word="token")


def batch_metrics(tokens: DataFrame) -> DataFrame:
    """``batch_time, lines, tokens, dropped, distinct_kept`` from :func:`flagged_tokens` rows."""
    return tokens.groupBy("batch_time").agg(
        F.sum("lines").alias("lines"),
        F.sum("count").alias("tokens"),
        F.sum(F.when(F.col("blocked"), F.col("count")).otherwise(0)).alias("dropped"),
        F.count(F.when(F.col("token").isNotNull() & ~F.col("blocked"), F.lit(1))).alias("distinct_kept"))


def running_total(per_batch: DataFrame, order: str, value: str, out: str,
                  bucket: str = "1 day") -> DataFrame:
    """Add ``out``: the sum of ``value`` over this and all earlier rows by ``order``.

    A prefix sum in two levels so that no task holds every row: rows are
    grouped into time buckets, bucket totals (one row per bucket) get a
    running offset, and each bucket adds its own running sum to it.
    ``order`` must be unique per row.  The input (one row per batch, small
    next to the data it summarises) is checkpointed first.
    """
    b = F.window(order, bucket).start
    checkpoint_root(per_batch.sparkSession)
    staged = per_batch.withColumn("_bucket", b).checkpoint()
    offsets = (staged.groupBy("_bucket").agg(F.sum(value).alias("_bucket_sum"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_bucket_sum").over(
                       Window.orderBy("_bucket")
                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_bucket", "_offset"))
    inner = (Window.partitionBy("_bucket").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (staged.join(offsets, "_bucket")
            .withColumn(out, (F.col("_offset") + F.sum(value).over(inner)).cast("bigint"))
            .drop("_bucket", "_offset"))


def report_lines(kept: DataFrame, batches: DataFrame, chunks: int = 64) -> DataFrame:
    """One report per batch: ``batch_time, n_pairs, report``.

    ``report`` is ``Counts at time <epoch ms> ms [(w,n), (w,n), ...]``, or
    ``[]`` when nothing is kept.  A batch's pairs are joined in ``chunks``
    hashed sub-groups first, so a batch with a large vocabulary is built by
    many tasks before its single line is assembled.
    """
    pairs = kept.select(
        "batch_time",
        F.pmod(F.xxhash64("word"), F.lit(chunks)).alias("_chunk"),
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"),
                 F.lit(")")).alias("_pair"))
    parts = (pairs.groupBy("batch_time", "_chunk")
             .agg(F.array_join(F.collect_list("_pair"), ", ").alias("_text"),
                  F.count(F.lit(1)).alias("_n")))
    lines = (parts.groupBy("batch_time")
             .agg(F.array_join(F.collect_list("_text"), ", ").alias("_pairs"),
                  F.sum("_n").alias("n_pairs")))
    return (batches.select("batch_time").join(lines, "batch_time", "left")
            .select("batch_time",
                    F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
                    F.concat(F.lit("Counts at time "),
                             F.unix_millis("batch_time").cast("string"),
                             F.lit(" ms ["), F.coalesce(F.col("_pairs"), F.lit("")),
                             F.lit("]")).alias("report")))


def corpus_counts(tokens: DataFrame, token: str = "token", doc: str = "path") -> DataFrame:
    """``word, count, files``: total occurrences and distinct documents per token.

    Counted per (token, document) first and then per token, both with map
    side combining, instead of a distinct aggregate that would ship every
    (token, document) pair to the token's reducer.
    """
    per_doc = tokens.groupBy(F.col(token).alias("word"), doc).agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("word").agg(F.sum("_n").alias("count"),
                                       F.count(F.lit(1)).alias("files"))


def approx_distinct_words(tokens: DataFrame, by: str = "batch_time",
                          token: str = "token", lg_k: int = 16) -> DataFrame:
    """``by, tokens, distinct_est``: exact token total and a sketch estimate of distinct tokens."""
    return tokens.groupBy(by).agg(
        F.count(F.lit(1)).alias("tokens"),
        # The sketch skips empty strings, so no token may be one.
        approx_distinct(F.concat(F.lit("="), F.col(token)), lg_k).alias("distinct_est"))
