"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

The order of all n-gram digests is cut into fragments.  A document's n-grams
in one fragment are its segment.

1. Two similar documents differ in few n-grams, so with more fragments than
   differences at least one segment is equal in both.  Long documents would
   need many fragments; they share a band of their MinHash signatures instead.
   Documents that share neither with any other are done.
2. The others are indexed by their rarest n-grams, which similar documents
   must share, and compared with one document of each index entry.  Only pairs
   that are not connected by then are compared as well.
3. Overlaps are counted segment by segment and summed for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.matching import rows_by_id
from rivulet.session import checkpoint_root

#: Fragments in which overlaps are counted.
FRAGMENTS = 8
#: Bound on the chance that two similar documents share no key, and so are not compared.
MISS = 1e-9
#: Hashes of a MinHash signature at most.
MAX_HASHES = 170


def ngram_digests(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit digests of a text's distinct word n-grams; a text of fewer words is one n-gram.

    Words are cut at ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashed
    grams = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        grams = _mix(grams ^ hashed[i:len(words) - width + 1 + i])
    return np.unique(grams)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=None)
def _size_class(number: int, percent: int) -> tuple[int, int]:
    """Smallest size of a class of set sizes, and the segments that its documents are cut into.

    Any two similar sets lie in one class or in neighbouring ones.
    """
    low = 1
    for _ in range(number):
        low = max(low + 1, ceil(low * max(1.3, 100 / percent)))
    high = max(low, ceil(low * max(1.3, 100 / percent)) - 1)
    most = (100 - percent) * 2 * high // (100 + percent)  # n-grams in which similar sets differ
    if not most:
        return low, 0
    common, cut = percent * low // 100, most + 1
    while lgamma(cut + 1) - lgamma(most + 1) - lgamma(cut - most + 1) + common * log(most / cut) > log(MISS):
        cut += 1
    return low, cut


@lru_cache(maxsize=None)
def _band_shape(percent: int) -> tuple[int, int]:
    """Bands and rows of a MinHash signature of which similar sets share a band, but for the chance ``MISS``.

    More rows tell unlike sets apart better, and need more bands.
    """
    shapes = [(ceil(log(MISS) / log(1 - (percent / 100) ** rows)), rows) for rows in range(1, 9)]
    return max((s for s in shapes if s[0] * s[1] <= MAX_HASHES), key=lambda s: s[1], default=shapes[0])


def band_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """A digest of each band of the set's MinHash signature; their number does not grow with the set."""
    bands, rows = _band_shape(percent)
    # Digests are random, so multiples by random odd numbers order them independently.
    factors = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None] | np.uint64(1)
    least = np.min([(grams[at:at + 256] * factors).min(axis=1) for at in range(0, len(grams), 256)], axis=0)
    keys = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(rows, bands):
        keys = _mix(keys ^ row)
    return keys


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which similar sets share at least one.

    Those of a small set are digests of its segments that are not empty, in its
    size class and maybe the next.  Where a class needs more segments than a
    signature has bands, the bands stand for them.
    """
    number = 0
    while _size_class(number + 1, percent)[0] <= len(grams):
        number += 1
    following = _size_class(number + 1, percent)[0]
    out, banded = [], False
    for own in [number] + [number + 1] * (100 * len(grams) >= percent * following):
        cut = _size_class(own, percent)[1]
        if cut and len(grams) and cut > _band_shape(percent)[0]:
            banded = True
        elif cut and len(grams):
            at = ((grams >> np.uint64(32)) * np.uint64(cut) >> np.uint64(32)).astype(np.int64)
            begins = np.flatnonzero(np.diff(at, prepend=-1))
            sums = np.add.reduceat(_mix(grams), begins)
            out.append(_mix(sums ^ _mix(at[begins].astype(np.uint64) + np.uint64(own << 32))))
    if banded:
        out.append(band_keys(grams, percent))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and n-gram digests of a few documents at a time; texts stay in Arrow's buffers until their turn."""
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            piece = batch.slice(at, 128)
            yield piece.column("doc_id"), [ngram_digests(text.as_py(), width) for text in piece.column("text")]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64)))


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams in _pieces(batches, width):
            same = [int(_mix(g).sum()).to_bytes(8, "big") + int(_mix(~g).sum()).to_bytes(8, "big") for g in grams]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, grams), pa.int64()), pa.array(same, pa.binary()),
                 _lists([segment_keys(g, percent) for g in grams])], ["doc_id", "n", "same", "keys"])

    return docs.mapInArrow(profile, "doc_id long, n long, same binary, keys array<long>")


def _gram_rows(docs: DataFrame, width: int) -> DataFrame:
    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grams in _pieces(batches, width):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, grams), pa.int64()), _lists(grams)], ["doc", "n", "grams"])

    listed = docs.mapInArrow(list_grams, "doc long, n long, grams array<long>").checkpoint()
    return listed.select("doc", "n", F.explode("grams").alias("gram"))


def _least_overlap(n_one: Column, n_two: Column, percent: int) -> Column:
    """Shared n-grams that two sets of these sizes need: shared / (n_one + n_two - shared) >= percent / 100."""
    return F.ceil((n_one + n_two) * percent / (100 + percent) - 1e-9)


def _rarest_first(grams: DataFrame, percent: int) -> DataFrame:
    """``doc``, ``n`` and ``grams``: those shared with others, rarest first, where they can suffice for a link."""
    shared = grams.groupBy("gram").agg(F.count("*").alias("docs")).where("docs > 1")
    return (grams.join(shared, "gram").groupBy("doc", "n")
            .agg(F.sort_array(F.collect_list(F.struct("docs", "gram"))).alias("ordered"))
            .where(F.size("ordered") * 100 >= F.col("n") * percent)
            .select("doc", "n", F.col("ordered.gram").alias("grams")))


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar: overlaps counted by fragment, then summed."""
    one = segments.toDF("a", "n_a", "fragment", "segment_a")
    two = segments.toDF("b", "n_b", "fragment", "segment_b")
    overlap = F.sum(F.size(F.array_intersect("segment_a", "segment_b")))
    return (pairs.join(one, "a").join(two, ["b", "fragment"]).groupBy("a", "b", "n_a", "n_b")
            .agg(overlap.alias("shared"))
            .where(F.col("shared") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
            .select("a", "b"))


def _segments(ordered: DataFrame) -> DataFrame:
    return (ordered.select("doc", "n", F.explode("grams").alias("gram"))
            .groupBy("doc", "n", F.shiftrightunsigned("gram", 61).alias("fragment"))
            .agg(F.collect_list("gram").alias("segment")))


def _document_links(ordered: DataFrame, percent: int, linked: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Links that connect all similar documents, though not every pair of a connected group.

    ``linked`` picks the similar ones of the pairs ``a``, ``b``; by default their n-grams are counted.
    """
    if linked is None:
        segments = _segments(ordered).checkpoint()
        linked = lambda pairs: _linked(pairs, segments, percent)
    before = F.col("n") - F.size("grams")  # rarer n-grams, which no other document has
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1 - before
    index = (ordered.where(prefix > 0)
             .select("doc", "n", before.alias("before"), F.posexplode(F.slice("grams", 1, prefix.cast("int"))).alias("i", "gram"))
             .select("gram", "doc", "n", (F.col("before") + F.col("i")).alias("at"))).checkpoint()
    centers = index.groupBy("gram").agg(F.min(F.struct("at", "doc")).alias("center")).select(
        "gram", F.col("center.doc").alias("center"))
    stars = (index.join(centers, "gram").where("doc <> center")
             .select(F.least("doc", "center").alias("a"), F.greatest("doc", "center").alias("b")).distinct())
    links = linked(stars).checkpoint()

    groups = connected_components(links).toDF("doc", "part").checkpoint()
    placed = index.join(groups, "doc", "left").withColumn("part", F.coalesce("part", "doc"))
    central = centers.join(groups.toDF("center", "central"), "center", "left").select(
        "gram", F.coalesce("central", "center").alias("central"))
    apart = placed.join(central, "gram").where("part <> central").drop("central")
    one, two = apart.alias("one"), placed.alias("two")
    room = F.least(F.col("one.n") - F.col("one.at"), F.col("two.n") - F.col("two.at"))
    rest = (one.join(two, (F.col("one.gram") == F.col("two.gram")) & (F.col("one.part") != F.col("two.part"))
                     & (room >= _least_overlap(F.col("one.n"), F.col("two.n"), percent)))
            .select(F.least("one.doc", "two.doc").alias("a"), F.greatest("one.doc", "two.doc").alias("b")).distinct())
    return links.unionByName(linked(rest))


def similar_sets(grams: DataFrame, percent: float, linked: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets, given one row ``doc``, ``n`` (the set's size), ``gram`` per member.

    ``linked`` picks the similar ones of candidate pairs ``a``, ``b``, where there is a cheaper way than counting members.
    """
    return _document_links(_rarest_first(grams, percent).checkpoint(), percent, linked)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connected groups of documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct n-grams
    of ``width`` words) and ``component_id``, the smallest id reachable by links,
    the own id included.  Texts of fewer words are one n-gram; null texts and
    those without words have none and are linked with nothing.  Rows with a null
    id are in no group.  Similarities are exact up to 64-bit digests.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = _profiles(texts, width, percent).checkpoint()
    full = profiles.where("n > 0 and doc_id is not null")
    firsts = full.groupBy("same").agg(F.min("doc_id").alias("first"))
    distinct = rows_by_id(full, firsts.select("first").checkpoint(), "doc_id")
    keyed = distinct.select("doc_id", F.explode("keys").alias("key"))
    in_key = Window.partitionBy("key").orderBy("doc_id")  # neighbours alone, so no group is held
    asked = (keyed.select("doc_id", F.coalesce(F.lag("doc_id").over(in_key), F.lead("doc_id").over(in_key)).alias("other"))
             .where("other is not null").select("doc_id").distinct().checkpoint())
    ordered = _rarest_first(_gram_rows(rows_by_id(texts, asked, "doc_id"), width), percent).checkpoint()
    groups = connected_components(_document_links(ordered, percent))
    named = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        "same", F.coalesce("component", "first").alias("component_id"))
    return full.select("doc_id", "n", "same").join(named, "same").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(
        profiles.where("n = 0 or doc_id is null").select(
            "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def drop_similar_documents(docs: DataFrame, width: int = 5, percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    gone = (similar_documents(docs, width, percent, id_col, text_col)
            .where("doc_id <> component_id").select("doc_id").distinct().checkpoint())
    return rows_by_id(docs, gone, id_col, keep=False)
