"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a key made from their text and id.  Splitters are found by
counting the exact bytes below candidate keys in every partition and refining
the candidates around each target; then the rows move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

_LOW, _HIGH = -(1 << 63), (1 << 63) - 1
#: Low key bits taken from the id, so that even one text's copies can be split.
_ID_BITS = (1 << 24) - 1


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                    row_overhead: int = 16, tolerance: float = 0.001,
                    block_bytes: int = 128 << 20) -> DataFrame:
    """Give every row a ``shard`` of near-equal bytes and a gapless ``slot`` in it.

    A row weighs its text's UTF-8 bytes plus ``row_overhead``.  Shard borders
    are within ``tolerance`` of a shard's bytes, or as near as single rows
    allow.  Equal texts lie next to each other, so they share a shard unless a
    border must pass through them.  Rows equal in both id and text are never
    parted.  Each shard is numbered in blocks of about ``block_bytes``, so
    tasks stay the same size however large the shards are.

    All input columns are kept; an input ``shard`` or ``slot`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    text, row_id = F.col(text_col), F.col(id_col)
    key = (F.xxhash64(text).bitwiseAND(F.lit(~_ID_BITS))
           .bitwiseOR(F.xxhash64(row_id, F.lit(1)).bitwiseAND(F.lit(_ID_BITS))))
    keyed = docs.select(key.alias("key"), (text_bytes(text) + row_overhead).alias("size")).checkpoint()
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    blocks = max(1, -(-total // (n_shards * block_bytes)))
    borders, below = _find_borders(keyed, n_shards * blocks, total, rows, tolerance / blocks)

    @F.pandas_udf("struct<block: long, shard: int, base: long>")
    def place(keys: pd.Series) -> pd.DataFrame:
        block = np.searchsorted(borders, keys.to_numpy(), side="right")
        shard = block // blocks
        return pd.DataFrame({"block": block, "shard": shard.astype("int32"),
                             "base": below[block] - below[shard * blocks]})

    in_block = Window.partitionBy("_at.block").orderBy("_key", row_id)
    return (docs.drop("shard", "slot").withColumn("_key", key).withColumn("_at", place("_key"))
            .withColumn("slot", F.col("_at.base") + F.row_number().over(in_block) - 1)
            .withColumn("shard", F.col("_at.shard")).drop("_key", "_at"))


def _find_borders(keyed: DataFrame, pieces: int, total: int, rows: int, tolerance: float,
                  probes: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Keys that part the rows into ``pieces``, and the rows before each piece."""
    known = {_LOW: (0, 0), _HIGH: (total, rows)}  # key -> bytes and rows below it
    targets = [total * k / pieces for k in range(1, pieces)]
    slack = tolerance * total / pieces
    while True:
        keys = sorted(known)
        sizes = np.array([known[k][0] for k in keys])
        at, ask = [], set()
        for target, i in zip(targets, np.searchsorted(sizes, targets, side="right") - 1):
            i = min(int(i), len(keys) - 2)
            low, high = keys[i], keys[i + 1]
            nearest = min(low, high, key=lambda k: abs(known[k][0] - target))
            at.append(nearest)
            if (abs(known[nearest][0] - target) > slack and high - low > 1
                    and known[high][1] - known[low][1] > 1):
                step = max(1, (high - low) // (probes + 1))
                ask.update(range(low + step, high, step))
        if not ask:
            return np.array(at, dtype=np.int64), np.array([0] + [known[k][1] for k in at], dtype=np.int64)
        known.update(_count_below(keyed, sorted(ask)))


def _count_below(keyed: DataFrame, probes: list[int]) -> dict[int, tuple[int, int]]:
    """Exact bytes and rows below each probe; one small row per probe and partition is shuffled."""
    edges = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            bucket = np.searchsorted(edges, batch["key"].to_numpy(), side="right")
            np.add.at(sizes, bucket, batch["size"].to_numpy())
            rows += np.bincount(bucket, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pd.DataFrame({"bucket": full, "size": sizes[full], "n": rows[full]})

    counted = (keyed.mapInPandas(count, "bucket long, size long, n long")
               .groupBy("bucket").agg(F.sum("size"), F.sum("n")).collect())
    sums = np.zeros((len(edges) + 1, 2), dtype=np.int64)
    for bucket, size, n in counted:
        sums[bucket] = size, n
    return {k: (int(s), int(n)) for k, (s, n) in zip(probes, np.cumsum(sums, axis=0)[:-1])}
