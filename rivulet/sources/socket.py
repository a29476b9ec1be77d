"""Line-oriented socket feed as a stream of received lines.

Spark's socket source connects as a TCP client and cannot replay, so a
job that must recover lands the lines first
(:func:`rivulet.streaming.jobs.land_socket_lines`) and counts from the
landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Streaming rows ``recv_ts, line`` from ``host:port``."""
    return (spark.readStream.format("socket")
            .option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load()
            .select(F.col("timestamp").alias("recv_ts"), F.col("value").alias("line")))
