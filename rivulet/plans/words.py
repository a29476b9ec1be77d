"""Whole-table word-count queries over file lines and socket lines.

``file_lines`` holds the lines of files dropped into watched folders,
batched by 15-second buckets of the file's modification time;
``socket_lines`` holds received lines, batched by 1-second buckets of the
receive time.  ``blocked_words`` is the blocklist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import windows as W
from rivulet.operators import words as WD
from rivulet.operators.limits import preview_per_group
from rivulet.sources.tables import read_table


def file_lines(spark: SparkSession, tables_dir: str, start_ts: str | None = None) -> DataFrame:
    """Lines of files not older than ``start_ts`` (all files when None)."""
    lines = read_table(spark, tables_dir, "file_lines")
    if start_ts is not None:
        lines = lines.where(F.col("file_mtime") >= F.to_timestamp(F.lit(start_ts)))
    return lines


def socket_batches(spark: SparkSession, tables_dir: str,
                   interval: str = W.SOCKET_BATCH) -> DataFrame:
    """Socket lines labelled with their receive-time micro-batch."""
    return W.with_batch_time(read_table(spark, tables_dir, "socket_lines"), "recv_ts", interval)


def blocked_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return WD.blocklist(spark, read_table(spark, tables_dir, "blocked_words"))


def text_directory_lines(spark: SparkSession, tables_dir: str,
                         start_ts: str | None = None) -> DataFrame:
    """The line table of the directory source: path, line_no, file_mtime, line."""
    return file_lines(spark, tables_dir, start_ts).select("path", "line_no", "file_mtime", "line")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of each file line, with its position."""
    return WD.tokenize(read_table(spark, tables_dir, "file_lines"), keep=["path", "line_no"])


def tumbling_batches(spark: SparkSession, tables_dir: str,
                     interval: str = W.SOCKET_BATCH) -> DataFrame:
    """Each socket line's micro-batch label (end of its 1-second interval)."""
    return socket_batches(spark, tables_dir, interval).select("seq", "batch_time")


def batch_counts(lines: DataFrame, ts: str, interval: str) -> DataFrame:
    """Per-batch word counts of a line table labelled by ``ts`` buckets."""
    batched = W.with_batch_time(lines, ts, interval)
    return WD.count_words(WD.tokenize(batched, keep=["batch_time"]))


def file_batch_counts(spark: SparkSession, tables_dir: str,
                      start_ts: str | None = None) -> DataFrame:
    """Directory job counts: words per 15-second file-time batch."""
    return batch_counts(file_lines(spark, tables_dir, start_ts), "file_mtime", W.FILE_BATCH)


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 1-second batch of socket lines, no blocklist."""
    return WD.count_words(WD.tokenize(socket_batches(spark, tables_dir), keep=["batch_time"]))


def blocklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory job counts without blocklisted words."""
    return WD.drop_blocked(file_batch_counts(spark, tables_dir), blocked_words(spark, tables_dir))


def socket_kept_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recoverable job's kept counts: socket words per 1-second batch, blocklist applied."""
    return WD.drop_blocked(batch_word_counts(spark, tables_dir), blocked_words(spark, tables_dir))


def batch_balance(lines: DataFrame, blocked: DataFrame) -> DataFrame:
    """Per batch of labelled lines: lines, tokens, kept, dropped, distinct kept."""
    return WD.batch_metrics(WD.flagged_tokens(lines, blocked)).select(
        "batch_time", "lines", "tokens", (F.col("tokens") - F.col("dropped")).alias("kept"),
        "dropped", "distinct_kept")


def dropped_totals(balance: DataFrame) -> DataFrame:
    """``batch_time, dropped, dropped_total`` from :func:`batch_balance` rows."""
    return WD.running_total(balance.select("batch_time", "dropped"),
                            "batch_time", "dropped", "dropped_total")


def batch_token_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 1-second socket batch: lines, tokens, kept, dropped, distinct kept."""
    return batch_balance(socket_batches(spark, tables_dir), blocked_words(spark, tables_dir))


def dropped_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked-word occurrences per 1-second socket batch and their running total."""
    return dropped_totals(batch_token_balance(spark, tables_dir))


def batch_report_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report line per 1-second socket batch listing its kept word counts."""
    batches = socket_batches(spark, tables_dir).select("batch_time").distinct()
    return WD.report_lines(socket_kept_counts(spark, tables_dir), batches)


def batch_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` word counts of each 15-second directory batch, unranked."""
    return preview_per_group(file_batch_counts(spark, tables_dir), ["batch_time"], n, ["word"])


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token over all files: total occurrences and number of files."""
    return WD.corpus_counts(WD.tokenize(read_table(spark, tables_dir, "file_lines"),
                                        keep=["path"]))


def approx_distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tokens and estimated distinct tokens per 15-second directory batch."""
    batched = W.with_batch_time(file_lines(spark, tables_dir), "file_mtime", W.FILE_BATCH)
    return WD.approx_distinct_words(WD.tokenize(batched, keep=["batch_time"]))


def dropped_per_batch(lines: DataFrame, batches: DataFrame,
                      blocked: DataFrame) -> DataFrame:
    """``batch_time, dropped, dropped_total`` for every row of ``batches``.

    ``lines`` are labelled with ``batch_time``; ``batches`` lists every batch
    that must have a row, also those without a line or token.
    """
    flagged = WD.flag_blocked(WD.count_words(WD.tokenize(lines, keep=["batch_time"])), blocked)
    dropped = flagged.groupBy("batch_time").agg(
        F.sum(F.when(F.col("blocked"), F.col("count")).otherwise(0)).alias("dropped"))
    per_batch = (batches.select("batch_time").distinct().join(dropped, "batch_time", "left")
                 .select("batch_time", F.coalesce("dropped", F.lit(0)).cast("bigint")
                         .alias("dropped")))
    return WD.running_total(per_batch, "batch_time", "dropped", "dropped_total")
