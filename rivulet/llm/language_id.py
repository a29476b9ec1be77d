"""Language of texts by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed character n-grams.  Each
language has a few centroids, clustered from labelled texts; a text takes the
language of the centroid with the largest cosine, and is rejected when even
that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed n-grams a vector tells apart.
BUCKETS = 1 << 15
#: Code points handled at a time, so that a text of any length needs the same memory.
_STRIDE = 1 << 20
UNKNOWN = "und"
#: Share of a language's own texts that may be farther from its centroids than the rejection distance.
STRAYS = 0.005
_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed 2- and 3-grams of a whole text; None without a letter.

    Case is folded, and each run of other characters is one space.
    """
    letters, counts, last = _is_letter(), np.zeros(BUCKETS), np.full(2, 32, dtype=np.uint32)
    found = False
    for at in range(0, len(text or ""), _STRIDE):
        points = np.frombuffer(text[at:at + _STRIDE].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = letters[points]
        found = found or bool(letter.any())
        points = np.where(letter, points, np.uint32(32))
        before = np.concatenate([[last[-1] != 32], letter[:-1]])
        points = np.concatenate([last, points[letter | before]])
        mixed = points[1:] * np.uint32(0x9E3779B1) + points[:-1] * np.uint32(0x85EBCA6B)
        three = (mixed[1:] ^ (points[:-2] * np.uint32(0xC2B2AE35))) * np.uint32(0x27D4EB2F)
        for grams in (mixed[1:] * np.uint32(0x165667B1), three):
            counts += np.bincount(grams >> np.uint32(17), minlength=BUCKETS)
        last = points[-2:]
    return counts if found else None


class CentroidModel:
    """Centroids of every language over weighted n-gram vectors."""

    def __init__(self, langs: list[str], texts: np.ndarray, centroids: int = 4, rounds: int = 12):
        """``texts`` holds the gram counts of labelled texts, ``langs`` their languages; the counts are used up."""
        seen = np.count_nonzero(texts, axis=0)
        self.idf = (np.log((1 + len(texts)) / (1 + seen)) + 1).astype(np.float32)
        vectors = self.weigh(texts)
        self.langs, parts, self.floors = [], [], {}
        for lang in sorted(set(langs)):
            own = vectors[[x == lang for x in langs]]
            parts.append(_cluster(own, min(centroids, len(own)), rounds))
            self.langs += [lang] * len(parts[-1])
            self.floors[lang] = _floors(own, parts[-1], self.idf)
        self.centroids = np.concatenate(parts) if parts else np.zeros((0, BUCKETS), dtype=np.float32)

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """Turn float counts into unit vectors, in place."""
        np.log1p(counts, out=counts)
        counts *= self.idf
        counts /= np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1e-9)[:, None]
        return counts

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """Language and cosine of every text, and the least cosine to expect; ``und`` and 0 for null or letterless texts."""
        out = [(UNKNOWN, 0.0, 0.0)] * len(texts)
        for at in range(0, len(texts) if self.langs else 0, 64):
            counts = [gram_counts(t) for t in texts[at:at + 64]]
            full = [i for i, c in enumerate(counts) if c is not None]
            if full:
                cosines = self.weigh(np.array([counts[i] for i in full], dtype=np.float32)) @ self.centroids.T
                for i, best, row in zip(full, cosines.argmax(axis=1).tolist(), cosines):
                    floor = self.floors[self.langs[best]][int(np.count_nonzero(counts[i])).bit_length() - 1]
                    out[at + i] = (self.langs[best], min(1.0, max(0.0, float(row[best]))), float(floor))
        return out


def _cluster(vectors: np.ndarray, k: int, rounds: int) -> np.ndarray:
    """Spherical k-means, started from vectors that are far apart."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < k:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[own == j].sum(axis=0) if (own == j).any() else centroids[j] for j in range(k)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids.astype(np.float32)


def _floors(vectors: np.ndarray, centroids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The cosine that all but ``STRAYS`` of a language's texts reach, for texts of 1, 2, 4, ... distinct n-grams.

    Each text is thinned out to these sizes, and its own share is taken out of
    its centroid.  A size that no text has takes the value of the one before.
    """
    nearest = (vectors @ centroids.T).argmax(axis=1)
    sums = np.array([vectors[nearest == j].sum(axis=0) for j in range(len(centroids))])
    rng, cosines = np.random.default_rng(0), [[] for _ in range(BUCKETS.bit_length())]
    for vector, j in zip(vectors, nearest.tolist()):
        grams = np.flatnonzero(vector)
        others = centroids[:, grams].copy()
        rest = sums[j] - vector
        others[j] = rest[grams] / max(float(np.linalg.norm(rest)), 1e-3)
        if len(vectors) > 1:
            # The most frequent n-grams of a text are the likeliest in a part of it.
            order = np.argsort(rng.exponential(size=len(grams)) / (vector[grams] / idf[grams]))
            for size in range(len(grams).bit_length()):
                part = order[:1 << size]
                weights = idf[grams[part]]
                cosines[size].append(float((others[:, part] @ weights).max() / np.linalg.norm(weights)))
    floors = np.zeros(len(cosines))
    for size, found in enumerate(cosines):
        floors[size] = np.quantile(found, STRAYS) if found else floors[size - 1] if size else 0.0
    return floors


def fit_centroids(labelled: DataFrame, per_language: int = 300, centroids: int = 4,
                  text_col: str = "text", lang_col: str = "lang") -> CentroidModel:
    """Fit on at most ``per_language`` distinct labelled texts of each language.

    The texts are those with the smallest digests, so the sample does not depend
    on row order and many copies of a text count once.  Null and letterless
    texts and null languages are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col(lang_col)).agg(F.approx_count_distinct(F.xxhash64(text_col))).collect()}
    if not sizes:
        return CentroidModel([], np.zeros((0, BUCKETS), dtype=np.float32))
    # Thin out by digest before texts move: twice the bound, or all.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2 * per_language / n))])
    order = F.xxhash64(text_col)
    thin = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), order.alias("digest")).where(
        F.pmod("digest", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # about twice the bound for each language
        for batch in batches:
            for lang, text, digest in zip(batch["lang"], batch["text"], batch["digest"]):
                if (lang, digest) in seen:
                    continue
                seen.add((lang, digest))
                counts = gram_counts(text)
                if counts is not None:
                    full = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": [lang], "digest": [digest], "grams": [full.astype(np.int32)],
                                        "counts": [counts[full].astype(np.float32)]})

    distinct = (thin.mapInPandas(count, "lang string, digest long, grams array<int>, counts array<float>")
                .dropDuplicates(["lang", "digest"]))
    sample = distinct.selectExpr("*", "row_number() over (partition by lang order by digest) as place").where(
        F.col("place") <= per_language)
    langs, texts = [], np.zeros((per_language * len(sizes), BUCKETS), dtype=np.float32)
    for row in sample.orderBy("lang", "digest").toLocalIterator():
        texts[len(langs)][row.grams] = row.counts
        langs.append(row.lang)
    return CentroidModel(langs, texts[:len(langs)], centroids)


def language(text: Column, model: CentroidModel, spark) -> Column:
    """``struct<lang_pred, score, floor>``: the nearest centroid's language, its cosine and the least to expect."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double, floor: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang_pred", "score", "floor"])

    return predict(text)


def identify_languages(docs: DataFrame, model: CentroidModel, min_score: float = 0.05,
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    ``rejected`` marks texts whose nearest centroid has a cosine below
    ``min_score`` or below what nearly all labelled texts of that language and
    about that length reach, and null and letterless texts, which are ``und`` with score 0.
    Columns of the same names are replaced.
    """
    found = docs.withColumn("_language", language(F.col(text_col), model, docs.sparkSession))
    return found.withColumns({
        "lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score"),
        "rejected": (F.col("_language.lang_pred") == UNKNOWN) |
                    (F.col("_language.score") < F.greatest("_language.floor", F.lit(min_score))),
    }).drop("_language")
