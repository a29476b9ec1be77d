"""Readers for stored tables: Kafka-shaped messages, file lines, socket lines.

Each reader takes the folder holding ``<name>.parquet`` tables and reads
with an explicit schema, so a batch read and a stream replay of the same
folder agree, and column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Public Kafka source schema.
MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SOCKET_LINES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

#: Events of a shop's users; ``ts`` is UTC.
EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

BLOCKED_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "file_lines": FILE_LINES_SCHEMA,
    "socket_lines": SOCKET_LINES_SCHEMA,
    "blocked_words": BLOCKED_WORDS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many tasks as the session has cores.

    A table stored as a few large row groups scans in a few tasks, which
    would leave most cores idle in the CPU-heavy steps after it (JSON
    parsing, tokenizing).  Its rows are dealt out anew in partitions of about
    the size that Spark advises, so that more rows make more tasks, not larger
    ones.  Large inputs already have more splits than cores and pass through
    unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, tables_dir: str, name: str,
               spread_scan: bool = True) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet``, with its schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return spread(df) if spread_scan and name != "blocked_words" else df


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Replay ``<name>.parquet`` under ``tables_dir`` as a stream.

    The table may be one file, a folder of part files, or files that arrive
    over time under names that ``glob`` (default ``<name>*.parquet``) matches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{glob or f'{name}*.parquet'}")
