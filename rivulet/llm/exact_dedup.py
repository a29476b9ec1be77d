"""Exact duplicates, with heavily repeated texts settled before the shuffle.

A Misra-Gries summary (``freqItems``) names every digest that holds more than
``support`` of all rows.  Their groups are counted exactly, broadcast, and
resolved where the rows are; only the other digests are shuffled by key, so
no group of copies can overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with each run of ASCII white space as one space; null is empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(spaced.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = 0.002) -> DataFrame:
    """Group equal texts; the row with the smallest id stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.  Null texts count as
    empty.  Rows with a null id stay only in groups without any id, and of rows
    that repeat id and text exactly one stays.  Other columns are ignored.

    The broadcast holds at most ``1 / support`` digests, whatever the input.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(
        F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    summary = keyed.stat.freqItems(["text_sha256"], support)
    frequent = summary.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = (keyed.join(F.broadcast(frequent), "text_sha256")
               .groupBy("text_sha256")
               .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))).checkpoint()
    settled = keyed.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = (keyed.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
              .withColumns({"first": F.min(order).over(group),
                            "group_size": F.count("*").over(group)}))
    return settled.unionByName(others).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
