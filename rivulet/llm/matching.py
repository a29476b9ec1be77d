"""Joins that pick rows of a wide table by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that are broadcast at most (about 16 MB); more are joined by shuffling.
MAX_BROADCAST_IDS = 1_000_000


def rows_by_id(rows: DataFrame, ids: DataFrame, column: str, keep: bool = True) -> DataFrame:
    """Rows whose ``column`` is among ``ids`` (one column, stored), or with ``keep=False`` the others.

    Up to ``MAX_BROADCAST_IDS`` ids travel to the rows, so that wide rows stay where they are.
    """
    side = ids.toDF(column)
    if ids.count() <= MAX_BROADCAST_IDS:
        side = F.broadcast(side)
    return rows.join(side, column, "left_semi" if keep else "left_anti")
