"""Documents packed into training sequences by non-negative least squares.

Long documents fill whole windows.  What is left of each document is a piece
shorter than a window; all that matters about it is its length.  The lengths'
histogram is matched by repeating a few combinations that fill a window, whose
repeat counts a non-negative least squares fit gives; the rest is packed
greedily.  The plan is as small as the window, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.hashing import text_blocks
from rivulet.llm.tokenizing import ShippedTokenizer
from rivulet.session import checkpoint_root

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PIECE_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
#: Text encoded at once; the more there is, the more often its words recur.
BLOCK_BYTES = 8 << 20


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of up to ``window``.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    A null text is empty: its one piece holds ``end_id`` alone.
    """
    tokenizer = ShippedTokenizer(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load()
        for batch in text_blocks(batches, "text", BLOCK_BYTES):
            texts = batch.column("text").fill_null("").to_pylist()
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(texts)):
                raw, n = ids.astype("<u4").tobytes() + end_id.to_bytes(4, "little"), len(ids) + 1
                rows += [(doc, s, min(window, n - s), n, raw[4 * s:4 * (s + window)]) for s in range(0, n, window)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)],
                                             ["doc_id", "start", "length", "doc_tokens", "ids"])
        encoder.forget_words()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def fill_patterns(histogram: np.ndarray, shapes: int = 3) -> list[tuple[int, ...]]:
    """Shallow combinations of lengths that fill a window: pairs, and triples with a repeated length.

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the window.
    """
    window, have = len(histogram) - 1, histogram > 0
    lengths = np.flatnonzero(have)
    found = {(int(a), int(window - a)) for a in lengths if 2 * a >= window and a < window and have[window - a]}
    for k in range(2, shapes + 1):  # k equal lengths and what completes them
        for a in lengths[lengths * k <= window]:
            rest = int(window - k * a)
            if rest == 0 or have[rest]:
                found.add(tuple(sorted([int(a)] * k + [rest] * (rest > 0), reverse=True)))
    common = lengths[np.argsort(-histogram[lengths], kind="stable")][:24]
    for a in common:  # a common length, any other, and what completes them
        for b in lengths[lengths < window - a]:
            rest = int(window - a - b)
            if have[rest]:
                found.add(tuple(sorted((int(a), int(b), rest), reverse=True)))
    return sorted(found, reverse=True)


def solve_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Repeat counts ``x >= 0`` that bring the patterns' pieces near the histogram in least squares.

    Multiplicative updates on the sparse pattern matrix: ``x`` stays positive and the error only falls.
    """
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.fromiter((n for p in patterns for n in p), np.int64)
    gather = lambda values: np.bincount(owner, weights=values[length], minlength=len(patterns))
    target = gather(histogram.astype(float))
    x = np.ones(len(patterns))
    for _ in range(rounds):
        x *= target / np.maximum(gather(np.bincount(length, weights=x[owner], minlength=len(histogram))), 1e-12)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how often each is used, so that every piece has exactly one place."""
    window = len(histogram) - 1
    left = histogram.copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    patterns = fill_patterns(left)
    if patterns:
        repeats = solve_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            sizes, counts = np.unique(patterns[i], return_counts=True)
            times = int(min(round(repeats[i]), *(left[sizes] // counts)))
            if times > 0:
                left[sizes] -= counts * times
                plan.append((patterns[i], times))
    while left.any():  # largest first, each gap filled with the largest that fits
        free, rest, chosen = window, left.copy(), []
        while free and (fits := np.flatnonzero(rest[:free + 1])).size:
            size = int(fits[-1])
            rest[size] -= 1
            free -= size
            chosen.append(size)
        sizes, counts = np.unique(chosen, return_counts=True)
        times = int((left[sizes] // counts).min())
        left[sizes] -= counts * times
        plan.append((tuple(chosen), times))
    return plan


def pack_pieces(pieces: DataFrame, window: int = 2048, rows_per_block: int = 1_000_000) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``window``), and is
    read twice, so pass a stored table.  Other columns are kept; an input
    ``sequence_id`` or ``offset`` is replaced.  Pieces fill their sequence from
    0 without gaps; what a sequence lacks to ``window`` is padding.

    Pieces of one length are interchangeable: each is numbered within its
    length, in blocks of about ``rows_per_block``, and the number names its place.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    blocks = -(-pieces.count() // rows_per_block) or 1
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    sizes = pieces.groupBy("length", "_block").agg(F.count("*").alias("_n")).checkpoint()
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = n
    firsts, places = _places(plan_sequences(histogram), window)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Runs of a length are sorted by length, then by the rank they begin at.
        run = np.searchsorted(firsts, length.to_numpy() * _RANKS + rank.to_numpy(), side="right") - 1
        first_rank, first_sequence, per_sequence, offset = places[run].T
        step = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first_sequence + step // per_sequence,
                             "offset": offset + step % per_sequence * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_block = Window.partitionBy("length", "_block").orderBy("doc_id", "start")
    return (pieces.withColumn("_rank", F.row_number().over(in_block) - 1)
            .join(starts, ["length", "_block"])
            .withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
            .withColumns({c: F.col(f"_place.{c}") for c in ("sequence_id", "offset")})
            .drop("_block", "_rank", "_before", "_place"))


#: More than the pieces of any one length.
_RANKS = 1 << 48


def _places(plan: list[tuple[tuple[int, ...], int]], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted run starts, and each run's first rank, first sequence, pieces a sequence and offset."""
    used, runs, sequence = np.zeros(window + 1, dtype=np.int64), [], 0
    for pattern, times in plan:
        sizes, counts = np.unique(pattern, return_counts=True)
        offset = 0
        for size, count in zip(sizes.tolist(), counts.tolist()):
            runs.append((size * _RANKS + used[size], used[size], sequence, count, offset))
            used[size] += count * times
            offset += size * count
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return table[:, 0], table[:, 1:]


def pack_documents(docs: DataFrame, tokenizer_path: str, store_path: str, window: int = 2048,
                   **columns) -> DataFrame:
    """Tokenize, cut and pack documents; the pieces with their ids are kept in ``store_path``."""
    token_pieces(docs, tokenizer_path, window, **columns).write.parquet(store_path)
    return pack_pieces(docs.sparkSession.read.parquet(store_path), window)
