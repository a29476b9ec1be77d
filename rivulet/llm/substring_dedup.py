"""Passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the UTF-8 bytes sets chunk borders from the text
itself, so an insertion moves only the borders beside it.  Chunks are counted
by digest; neighbouring repeated chunks are joined into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: One random 32-bit number for each byte value, the same everywhere.
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), seed=7) for b in range(256)], dtype=np.uint32)
#: Shortest chunk and mean rest, in bytes: small, so that whole chunks fill most of a passage of 50 words.
CHUNKS = 8, 16
#: Bytes hashed at a time; a border depends on the 32 bytes before it alone.
_STRIDE = 1 << 22


def chunk_ends(raw: bytes, shortest: int = 16, mean_rest: int = 32, longest: int = 256) -> list[int]:
    """End of every chunk: the first border at least ``shortest`` bytes on, or ``longest``.

    A border follows each byte at which the rolling hash is divisible by
    ``mean_rest`` (a power of two).
    """
    data = np.frombuffer(raw, dtype=np.uint8)
    borders = []
    for begin in range(0, len(data), _STRIDE):
        lead = min(begin, 31)
        rolled = _GEAR[data[begin - lead:begin + _STRIDE]]
        for shift in (1, 2, 4, 8, 16):  # rolled[i] sums gear[i - k] << k for k < 32
            before = rolled[:-shift] << np.uint32(shift)
            rolled = rolled.copy()
            rolled[shift:] += before
        # High bits depend on all 32 bytes.
        hit = np.flatnonzero(rolled[lead:] >> np.uint32(32 - mean_rest.bit_length() + 1) == 0)
        borders.append(hit + begin + 1)
    ends, last = [], 0
    for border in np.concatenate(borders).tolist() if borders else []:
        while border - last > longest:
            last += longest
            ends.append(last)
        if border - last >= shortest:
            last = border
            ends.append(border)
    while len(raw) > last:
        last = min(len(raw), last + longest)
        ends.append(last)
    return ends


def document_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (a number for each input row), ``doc_id``, ``start``, ``length`` (UTF-8 bytes) and 64-bit ``digest`` of every chunk."""

    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                if not text:
                    continue
                raw = text.encode()
                ends = np.array(chunk_ends(raw, *CHUNKS))
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), 100_000):
                    part = slice(at, at + 100_000)
                    digests = [xxhash.xxh3_64_intdigest(raw[s:e])
                               for s, e in zip(starts[part].tolist(), ends[part].tolist())]
                    yield pd.DataFrame({"row": row, "doc_id": doc, "start": starts[part], "length": (ends - starts)[part],
                                        "digest": np.array(digests, dtype=np.uint64).view(np.int64)})

    return (docs.where(F.col(id_col).isNotNull())
            .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                    F.col(text_col).alias("text"))
            .mapInPandas(_together(chunk), "row long, doc_id long, start long, length int, digest long"))


def _together(chunk, rows: int = 50_000):
    """Join a function's small frames into larger ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in chunk(batches):
            held.append(frame)
            n += len(frame)
            if n >= rows:
                yield pd.concat(held)
                held, n = [], 0
        if held:
            yield pd.concat(held)

    return run


def repeated_passages(docs: DataFrame, min_bytes: int = 100,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_bytes`` made of chunks that another document also holds.

    Returns one row per document and stretch of a passage whose chunks have the
    same keeper: ``doc_id``, ``start`` and ``length`` in UTF-8 bytes,
    ``keep_id`` (the smallest id of a document that has these chunks beside the
    same neighbour) and ``kept`` (this document is the one whose copy stays).
    ``min_bytes`` applies to the whole passage, so a stretch can be shorter.  Edges are found up to a chunk, about 25 bytes, inside the
    true ones.  Documents without id or text, and repeats within one document
    only, give no rows.  Rows that share an id count as one document, and each
    gives rows of its own.
    """
    # Windows add what is known of a chunk's copies to the chunk itself, so that chunks move once for each step and are never stored.
    copies = Window.partitionBy("digest")
    shared = (document_chunks(docs, id_col, text_col)
              .withColumns({"keep_id": F.min("doc_id").over(copies), "last": F.max("doc_id").over(copies)})
              .where("keep_id < last").drop("last"))
    in_doc = Window.partitionBy("row").orderBy("start")
    begins = F.col("start") != F.coalesce(F.lag(F.col("start") + F.col("length")).over(in_doc), F.lit(-1))
    found = (shared.withColumn("begins", begins.cast("int"))
             .withColumn("passage", F.sum("begins").over(in_doc))
             .withColumn("whole", F.sum("length").over(Window.partitionBy("row", "passage")))
             .where(F.col("whole") >= min_bytes))
    # A common phrase is a chunk of many passages, so a keeper must have a neighbour of the chunk as well.
    in_passage = Window.partitionBy("row", "passage").orderBy("start")
    pair = F.xxhash64(F.lag("digest").over(in_passage), "digest")
    held = (found.select("row", "doc_id", "passage", "start", "length", "keep_id", pair.alias("pair"))
            .withColumn("keeper", F.min("doc_id").over(Window.partitionBy("pair"))).drop("pair"))
    own = F.when(F.lag("start").over(in_passage).isNotNull(), F.col("keeper"))  # a passage's first chunk has none before it
    keep_id = F.coalesce(F.least(own, F.lead("keeper").over(in_passage)), "keep_id")
    held = held.select("row", "doc_id", "passage", "start", "length", keep_id.alias("keep_id"))
    turns = F.col("keep_id") != F.lag("keep_id").over(in_passage)
    passage = Window.partitionBy("row", "passage")
    end = F.col("start") + F.col("length")
    # Some documents go on alike for a few letters: a lone chunk across a passage's edge is no part of it.
    edge = ((F.col("chunks") == 1) & (F.max("chunks").over(passage) > 1) & (F.col("length") < min_bytes)
            & ((F.col("start") == F.min("start").over(passage)) | (end == F.max(end).over(passage))))
    return (held.withColumn("turns", F.coalesce(turns.cast("int"), F.lit(0)))
            .withColumn("stretch", F.sum("turns").over(in_passage))
            .groupBy("row", "doc_id", "passage", "stretch", "keep_id")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"), F.count("*").alias("chunks"))
            .withColumn("edge", edge).where("not edge")
            .select("doc_id", "start", "length", "keep_id", (F.col("doc_id") == F.col("keep_id")).alias("kept")))
