"""Benchmark passages found in training documents.

The word n-grams of the benchmark items are hashed into a sorted set that is
broadcast; each document's word windows are looked up in it, and every hit is
confirmed word by word.  Documents are read once and not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TO_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else
                  b + 32 if chr(b).isupper() else 32 for b in range(256))
_MIX = 0x9E3779B97F4A7C15
HITS = "struct<n_words: long, spans: array<struct<begin: long, end: long>>, items: array<string>>"


def words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, with A-Z lower-cased; none for null."""
    return (text or "").encode().translate(_TO_WORDS).split()


class NgramSet:
    """Word windows of benchmark items: ``n`` consecutive words, or a shorter item's all."""

    def __init__(self, items: Iterable[tuple[str, str | None]], n: int = 10):
        self.ids: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            own = [self.ids.setdefault(w, len(self.ids)) for w in words(text)]
            for i in range(max(1, len(own) - n + 1) if own else 0):
                windows.setdefault(tuple(own[i:i + n]), set()).add(item)
        self.windows = windows
        self.keys = {}
        for size in {len(w) for w in windows}:
            grams = np.array([w for w in windows if len(w) == size], dtype=np.uint64)
            self.keys[size] = np.unique(_roll(grams.T))

    def hits(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, merged ``[begin, end)`` word spans that are hit, and the items hit."""
        found, get = words(text), self.ids.get
        ids = np.array([get(w, -1) for w in found], dtype=np.int64)
        spans, items = [], set()
        for size, keys in self.keys.items():
            if len(ids) < size or not len(keys):
                continue
            columns = [ids[i:len(ids) - size + 1 + i] for i in range(size)]
            known = np.flatnonzero(np.minimum.reduce(columns) >= 0)
            rolled = _roll([c[known].astype(np.uint64) for c in columns])
            at = np.minimum(np.searchsorted(keys, rolled), len(keys) - 1)
            for begin in known[keys[at] == rolled].tolist():
                item = self.windows.get(tuple(ids[begin:begin + size].tolist()))
                if item:  # a window with the same hash is not a hit
                    spans.append((begin, begin + size))
                    items |= item
        return len(found), merge_spans(spans), sorted(items)


def _roll(columns) -> np.ndarray:
    out = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        out = (out ^ column) * np.uint64(_MIX)
        out ^= out >> np.uint64(29)
    return out


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans that cover the same places without overlap."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def cut_words(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without the words of the spans and what stands between them."""
    raw, places, out, at = text.encode(), None, [], 0
    for begin, end in spans:
        places = places or [m.span() for m in _WORD.finditer(raw)]
        out.append(raw[at:places[begin][0]])
        at = places[end - 1][1]
    return b"".join([*out, raw[at:]]).decode()


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text",
                        max_set_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with ``hits``: ``struct<n_words, spans, items>``, replacing a column of that name.

    ``spans`` are merged word ranges that lie in any occurrence of a window of a
    benchmark item, ``items`` the ids (as strings, sorted) of the items found.
    Null texts have no words; an item without words is never found, and an item
    with a null id is named ``''``.

    A benchmark of up to ``max_set_bytes`` of text is searched in one pass.  A
    larger one is searched part by part, each part within that bound.  In
    memory a set takes about 60 times its text, 250 MB at the default bound.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("item_text"))
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    parts = -(-size // max_set_bytes) or 1
    found = [f"_hits_{i}" for i in range(parts)]
    out = docs.drop("hits")
    for i, name in enumerate(found):
        part = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(parts)) == i)
        out = out.withColumn(name, _search(F.col(text_col), part, n))
        if parts > 1:  # one part's set in memory at a time
            checkpoint_root(docs.sparkSession)
            out = out.checkpoint()
    if parts == 1:
        return out.withColumnRenamed(found[0], "hits")
    return out.withColumn("hits", _united(*found)).drop(*found)


def _search(text: Column, part: DataFrame, n: int) -> Column:
    spark = part.sparkSession
    ngrams = spark.sparkContext.broadcast(NgramSet([(r[0], r[1]) for r in part.toLocalIterator()], n))

    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        return _frame(map(ngrams.value.hits, texts))

    return search(text)


def _united(*names: str) -> Column:
    @F.pandas_udf(HITS)
    def unite(*hits: pd.DataFrame) -> pd.DataFrame:
        return _frame((row[0][0], merge_spans((s["begin"], s["end"]) for h in row for s in h[1]),
                       sorted({i for h in row for i in h[2]}))
                      for row in zip(*(h.itertuples(index=False, name=None) for h in hits)))

    return unite(*names)


def _frame(rows) -> pd.DataFrame:
    return pd.DataFrame([(n, [{"begin": b, "end": e} for b, e in spans], items)
                         for n, spans, items in rows], columns=["n_words", "spans", "items"])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True,
                          text_col: str = "text", **options) -> DataFrame:
    """Documents free of benchmark text: without those that hold any, or with the passages cut out."""
    marked = find_benchmark_text(docs, benchmark, text_col=text_col, **options)
    if whole_documents:
        return marked.where(F.size("hits.items") == 0).select(*docs.columns)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.DataFrame) -> pd.Series:
        return pd.Series([t if t is None else cut_words(t, [(s["begin"], s["end"]) for s in spans])
                          for t, spans in zip(texts, hits["spans"])], dtype=object)

    return marked.withColumn(text_col, cut(text_col, "hits")).select(*docs.columns)
