"""Near-duplicate lines across documents, by MinHash.

Each distinct line gets a MinHash signature of character shingles.  Lines that
agree on a band of it are candidates; their exact Jaccard similarity decides,
and of every connected group of lines one occurrence stays.  Groups of
candidates are first connected through a few of their pairs; where that leaves
them in several parts, the pairs between parts are compared, in large groups by
an exact join on rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.hashing import mix, part_hashes, text_blocks, text_bytes
from rivulet.llm.matching import rows_by_id
from rivulet.llm.ngram_join import similar_sets
from rivulet.session import checkpoint_root, dropping_shuffles, work_dir

#: Bands and rows of the signature.  One changed word replaces more of its wide shingles than of the
#: narrow ones that are compared: a similarity of 0.8 is about 0.6 here, and shares a band with probability 0.998.
BANDS, ROWS = 14, 2
#: Characters of a signature's shingles in lines with many and with few spaces, and of the exact comparison's.
WIDE, SHORT, NARROW = 14, 7, 5
#: Lines of a band's group whose remaining pairs are compared one by one, by their sketches.
PAIRED = 1000
_LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([b]), seed=3) for b in range(256)], dtype=np.uint64)
#: Flipping fixed random bits of one hash gives each position of the signature its own order of shingles.
_FLIPS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line``, its 64-bit ``line_id``, and ``more`` columns; null texts have no lines."""
    return (docs.where(F.col(text_col).isNotNull())
            .select(*more, F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
            .withColumn("line_id", F.xxhash64("line")))


def band_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of a line, kind of its signature (0 or 1) and the keys of its bands, for every signature.

    A signature's shingles are the ``WIDE`` characters that begin at each word,
    or, in a line with few spaces, the ``SHORT`` ones that begin at each
    character.  Lines between the two have a signature of either kind, so that
    an added word does not part them.  Lines are not empty.
    """
    raw, offsets = text_bytes(lines)
    begins = np.flatnonzero((raw & 0xC0) != 0x80)  # of characters
    edges, bytes_at = np.searchsorted(begins, offsets), np.append(begins, len(raw))
    spaces = np.append(0, np.cumsum(raw == 32))[offsets]
    length, words = np.diff(edges), np.diff(spaces) + 1
    line, at = np.repeat(np.arange(len(length)), length), np.arange(len(begins))
    is_first, end = at == edges[line], edges[line + 1]
    kinds = [((words > 10) & (length <= 56 * words), is_first | (raw[begins - 1] == 32), WIDE),
             ((words <= 20) | (length > 28 * words), is_first | (at + SHORT <= end), SHORT)]
    owners, hashes = [], []
    for kind, (has, begin, width) in enumerate(kinds):
        chosen = np.flatnonzero(has[line] & begin)
        stops = np.minimum(chosen + width, end[chosen])
        owners.append(2 * line[chosen] + kind)
        hashes.append((bytes_at[chosen], bytes_at[stops]))
    owners = np.concatenate(owners)
    values = part_hashes(_LETTERS[raw], *(np.concatenate(side) for side in zip(*hashes)))
    runs = np.flatnonzero(np.diff(owners, prepend=-1))
    least = [mix(np.minimum.reduceat(values ^ flip, runs)) for flip in _FLIPS]
    keys = [mix(sum(least[b * ROWS + r] << np.uint64(r) for r in range(ROWS)) + np.uint64(b)) for b in range(BANDS)]
    return owners[runs] // 2, owners[runs] % 2, np.stack(keys, axis=1)


def sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``line_id`` and ``key`` of each band of the distinct lines, for :func:`band_neighbours`."""
    for block in text_blocks(batches, "line"):
        _, at = np.unique(block.column("line_id").to_numpy(), return_index=True)
        block = block.take(pa.array(at))
        # Signing takes about 100 bytes of memory for each byte of text, so only a part is signed at a time.
        for part in text_blocks(iter([block]), "line", 1 << 18):
            owner, _, keys = band_keys(part.column("line"))
            # One number holds 48 bits of a band and 16 of the next, so that a row is two numbers when it moves.
            keys = (keys & ~np.uint64(0xFFFF)) | (np.roll(keys, 1, axis=1) >> np.uint64(48))
            yield pa.RecordBatch.from_arrays([part.column("line_id").take(pa.array(np.repeat(owner, BANDS))),
                                              pa.array(keys.ravel().view(np.int64))], ["line_id", "key"])


def band_neighbours(lines: DataFrame) -> DataFrame:
    """``line_id``, ``band``, ``place`` (from 1), ``previous`` and ``first`` of every line in a band's group, but for its first.

    A group is sorted by the next band, which puts lines that agree on both side by side.
    """
    band = F.shiftright("key", 16)
    signed = lines.select("line_id", "line").mapInArrow(sign_lines, "line_id long, key long").repartition(band)
    group = Window.partitionBy("band").orderBy("key", "line_id")
    # Equal lines lie side by side and count once.
    return signed.withColumn("band", band).select(
        "line_id", "band", F.dense_rank().over(group).alias("place"), F.lag("line_id").over(group).alias("previous"),
        F.first("line_id").over(group.rowsBetween(Window.unboundedPreceding, 0)).alias("first")).where(
        "place > 1 and line_id <> previous")


@lru_cache(maxsize=2000)
def line_shingles(line: str) -> np.ndarray:
    """Sorted digests of a line's distinct runs of ``NARROW`` characters; a shorter line is one run."""
    letters = np.frombuffer(line.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    width = min(NARROW, len(letters))
    digests = np.full(len(letters) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        digests = mix(digests + letters[i:len(letters) - width + 1 + i])
    return np.unique(digests)


def line_sketches(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``sketch``: the number of a line's shingles, then 256 bits, each the parity of those that fall on it."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "line"):
            sets = [line_shingles(line) for line in block.column("line").to_pylist()]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            places = np.repeat(np.arange(len(sets)), sizes) * 256 + (np.concatenate(sets) & np.uint64(255)).astype(np.int64)
            odd = np.bincount(places, minlength=256 * len(sets)) & 1
            bits = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, 4)
            values = np.column_stack([sizes, bits])
            ends = np.arange(0, values.size + 1, 5, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("line_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], ["line_id", "sketch"])

    return lines.select("line_id", "line").mapInArrow(sketch, "line_id long, sketch array<long>").dropDuplicates(["line_id"])


def may_be_similar(one: Column, two: Column, similarity: float) -> Column:
    """False only for sketches of lines below this similarity: a bit that differs needs a shingle that one line lacks."""
    differ = sum((F.bit_count(one[i].bitwiseXOR(two[i])) for i in range(2, 5)), F.bit_count(one[1].bitwiseXOR(two[1])))
    return differ <= (one[0] + two[0]) * ((1 - similarity) / (1 + similarity)) + 1e-6


def line_links(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links ``a``, ``b`` that connect all lines which share a band and have at least this Jaccard similarity.

    Each line of a band's group is compared with the first and with the one
    before it.  Where that leaves a group in several parts, lines of different
    parts are compared as well, or, in a group of more than ``PAIRED`` lines,
    joined exactly on their rarest shingles.  Sketches spare most unlike pairs
    the comparison, so that their texts do not move.
    """
    near = band_neighbours(lines).checkpoint()
    known = near.select(F.explode(F.array("line_id", "first"))).distinct().checkpoint()
    sketches = line_sketches(rows_by_id(lines, known, "line_id")).checkpoint()

    def compared(pairs: DataFrame) -> DataFrame:
        sides = (pairs.distinct().join(sketches.toDF("line_id", "one"), "line_id")
                 .join(sketches.toDF("other", "two"), "other"))
        return _similar(sides.where(may_be_similar(F.col("one"), F.col("two"), similarity)), lines, similarity)

    links = compared(near.select("line_id", F.explode(F.array("previous", "first")).alias("other"))).checkpoint()
    apart = _members_apart(near, links).checkpoint()
    small, large = apart.where(F.col("size") <= PAIRED), apart.where(F.col("size") > PAIRED).select("line_id").distinct()
    small = small.join(sketches, "line_id")
    one, two = small.alias("one"), small.alias("two")
    pairs = one.join(two, (F.col("one.band") == F.col("two.band")) & (F.col("one.part") < F.col("two.part"))
                     & may_be_similar(F.col("one.sketch"), F.col("two.sketch"), similarity))
    more = _similar(pairs.select("one.line_id", F.col("two.line_id").alias("other")), lines, similarity).checkpoint()

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "line"):
            sets = [line_shingles(line) for line in block.column("line").to_pylist()]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("line_id"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["doc", "n", "grams"])

    texts = rows_by_id(lines, large.checkpoint(), "line_id").groupBy("line_id").agg(F.first("line").alias("line"))
    grams = texts.mapInArrow(list_shingles, "doc long, n long, grams array<long>").checkpoint()
    return links.unionByName(more).unionByName(similar_sets(
        grams.select("doc", "n", F.explode("grams").alias("gram")), 100 * similarity,
        lambda pairs: compared(pairs.toDF("line_id", "other"))))


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs of ``line_id`` and ``other`` with at least this Jaccard similarity, as ``a`` and ``b``."""
    pairs = (pairs.select(F.least("line_id", "other").alias("a"), F.greatest("line_id", "other").alias("b"))
             .distinct().checkpoint())
    asked = pairs.select(F.explode(F.array("a", "b"))).distinct().checkpoint()
    texts = rows_by_id(lines, asked, "line_id").groupBy("line_id").agg(F.first("line").alias("line"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "one"):
            alike = []
            for one, two in zip(block.column("one").to_pylist(), block.column("two").to_pylist()):
                one, two = line_shingles(one), line_shingles(two)
                small, large = sorted((len(one), len(two)))
                shared = len(np.intersect1d(one, two, assume_unique=True)) if small >= similarity * large else 0
                alike.append(shared >= similarity * (small + large - shared))
            yield block.select(["a", "b"]).filter(pa.array(alike))

    # Texts move, not their sets, which are several times as large.
    sides = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "two"), "b")
    return sides.select("a", "b", "one", "two").mapInArrow(compare, "a long, b long")


def _members_apart(near: DataFrame, links: DataFrame) -> DataFrame:
    """``band``, ``size``, ``line_id`` and ``part`` of the lines in groups that ``links`` leave in several parts.

    In groups of up to three lines all have been compared.
    """
    large = near.groupBy("band").agg(F.max("place").alias("size")).where("size > 3")
    members = near.join(large, "band").select("band", "size", F.explode(F.array("line_id", "first")).alias("line_id")).distinct()
    parts = connected_components(links).toDF("line_id", "part")
    placed = members.join(parts, "line_id", "left").withColumn("part", F.coalesce("part", "line_id")).checkpoint()
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return placed.join(split, "band", "left_semi")


def line_groups(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Every line of every document with its group of near duplicates.

    Returns ``doc_id``, ``line_no`` (from 0), ``line_group`` (a number that
    linked and equal lines share) and ``kept``: true for the group's first
    occurrence by document and line.  Empty lines are always kept and have no
    group.  Null texts have no lines; rows that repeat a document repeat its
    lines, and one stays.  Lines are told apart by 64-bit digests.
    """
    return _grouped(document_lines(docs, id_col, text_col), similarity)


def _grouped(found: DataFrame, similarity: float) -> DataFrame:
    """``found`` with ``line_group`` and ``kept`` in place of the lines; its other columns stay."""
    checkpoint_root(found.sparkSession)
    own = [c for c in found.columns if c not in ("line", "line_id")]
    full = found.where("line <> ''")
    with dropping_shuffles(found.sparkSession):
        groups = connected_components(line_links(full.select("line_id", "line"), similarity))
        placed = (full.drop("line").join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
                  .select(*own, F.coalesce("component", "line_id").alias("line_group"),
                          F.monotonically_increasing_id().alias("row"))).checkpoint()
    more = [c for c in own if c not in ("doc_id", "line_no")]  # keeps the lines of one row together
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *more, "line_no", "row")
    first = placed.groupBy("line_group").agg(F.min(order).alias("first"))
    empty = found.where("line = ''").select(*own, F.lit(None).cast("long").alias("line_group"),
                                            F.lit(True).alias("kept"))
    return placed.join(first, "line_group").select(
        *own, "line_group", (F.col("row") == F.col("first.row")).alias("kept")).unionByName(empty)


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Documents without the lines that :func:`line_groups` does not keep.

    A document left without any line goes; null and empty texts stay as they are.
    Rows are told apart by a key of their own, so ids may repeat or be null.
    """
    folder = work_dir(docs.sparkSession, "keyed-documents")
    docs.withColumn("_source", F.monotonically_increasing_id()).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)  # a key computed anew could differ
    found = document_lines(stored, id_col, text_col, "_source")
    dropped = (_grouped(found, similarity).where(~F.col("kept"))
               .groupBy("_source").agg(F.collect_set("line_no").alias("_dropped")))
    lines = F.split(text_col, "\n")
    left = F.filter(lines, lambda _, i: ~F.array_contains("_dropped", i))
    return (stored.join(dropped, "_source", "left").where(F.col("_dropped").isNull() | (F.size(left) > 0))
            .withColumn(text_col, F.when(F.col("_dropped").isNull(), F.col(text_col))
                        .otherwise(F.array_join(left, "\n"))).select(*docs.columns))
