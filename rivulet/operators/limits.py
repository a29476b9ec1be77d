"""Per-group previews: up to n rows of each group, in no particular order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview_per_group(df: DataFrame, group: Sequence[str], n: int,
                      order: Sequence[str]) -> DataFrame:
    """At most ``n`` rows of every group, unchanged.

    Which rows appear is not a ranking; ``order`` only makes the choice
    repeatable.  The ``row_number() <= n`` filter lets Spark put a group
    limit on the map side of the shuffle, so a huge group ships at most n
    rows per map task instead of all of them.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(w))
            .where(F.col("_row") <= n).drop("_row"))
