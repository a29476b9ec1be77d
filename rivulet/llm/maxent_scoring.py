"""Log probabilities of texts under a hashed maximum-entropy language model.

A word's probability is that of its class given the words before it, times
that of its subclass within the class and of its unit within the subclass; all
three are softmaxes over weights that hashed n-gram and skip features pick.  Frequent words are units of their own.  The
many rare ones share units by their last letters, and a word's count gives its
part of the unit, so every word of the corpus has a probability of its own.

All training texts are counted and learned from.  Tasks start each round from
the same weights, follow the gradient over their own texts, and the changes are
averaged.  Without any training the model equals add-one smoothed word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.hashing import mix, part_hashes, text_blocks, text_bytes
from rivulet.session import work_dir

#: Classes, subclasses of each, and units of each of those.
WIDTH, LEVELS = 16, 3
#: Units shared by words with the same last letters; the others are single words.
SHARED = 1024
#: Words whose counts travel to the tasks at most (16 bytes each); counts of rarer words are joined.
COUNTED = 1 << 20
#: Rows of hashed weights for each of the softmaxes.
ROWS = 1 << 16
#: Tokens of one gradient step, and its length.
STEP_TOKENS, RATE = 8192, 0.5
#: Numbers that describe a unit's neighbours when classes are formed.
CONTEXT = 8
#: Weight rows that are averaged together.
_BLOCK = 4096

_UNITS = WIDTH ** LEVELS
_WORDS = _UNITS - SHARED
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in _LOWER.tolist()], dtype=np.uint64)
#: The token that ends every text.
END = mix(np.array([1], dtype=np.uint64))[0]


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit digest and last-letters group of every token, and the number of tokens of each text.

    Tokens are the runs of characters other than ASCII white space, with A-Z
    lower-cased, and one end per text.  They are hashed in Arrow's buffer, without strings.
    """
    raw, offsets = text_bytes(texts)
    space = _SPACE[raw]
    begins, stops = ~space, ~space
    begins[1:] &= space[:-1]
    stops[:-1] &= space[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    begins[full] = ~space[full]
    full = offsets[1:][np.diff(offsets) > 0] - 1
    stops[full] = ~space[full]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    digests = np.empty(len(starts), dtype=np.uint64)
    for at in range(0, len(starts), 1 << 15):
        start, end = starts[at:at + (1 << 15)], ends[at:at + (1 << 15)]
        digests[at:at + (1 << 15)] = part_hashes(_LETTERS[raw[start[0]:end[-1]]], start - start[0], end - start[0])
    last = _LOWER[raw[ends - 1]].astype(np.uint64)
    before = np.where(ends - starts > 1, _LOWER[raw[ends - 2]], 0).astype(np.uint64)
    words = np.diff(np.searchsorted(starts, offsets))
    at = np.arange(len(starts)) + np.repeat(np.arange(len(words)), words)
    tokens, groups = np.full(len(starts) + len(words), END), np.zeros(len(starts) + len(words), dtype=np.int64)
    tokens[at], groups[at] = digests, (mix(last << np.uint64(8) | before) % np.uint64(SHARED)).astype(np.int64)
    return tokens, groups, words + 1


def count_words(texts: DataFrame) -> DataFrame:
    """``digest``, ``letters`` (group by last letters) and count ``n`` of every distinct token of a ``text`` column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 8 << 20):
            tokens, groups, _ = read_tokens(block.column("text"))
            digests, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(digests.view(np.int64)), pa.array(groups[first].astype(np.int32)),
                                              pa.array(n)], ["digest", "letters", "n"])

    found = texts.select("text").mapInArrow(count, "digest long, letters int, n long")
    return found.groupBy("digest").agg(F.min("letters").alias("letters"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the more frequent words, and the unit of every word."""

    tokens: int                # training tokens
    distinct: int              # distinct ones
    digests: np.ndarray        # sorted digests of the words counted here
    counts: np.ndarray
    units: np.ndarray          # their units, or -1 where last letters decide
    shared: np.ndarray         # unit of each group of last letters
    sizes: np.ndarray          # smoothed tokens of each unit

    def look_up(self, tokens: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (-1 if not held here) and unit of every token, and whether it is a unit of its own."""
        if not len(self.digests):
            return np.full(len(tokens), -1), self.shared[groups], np.zeros(len(tokens), dtype=bool)
        at = np.minimum(np.searchsorted(self.digests, tokens), len(self.digests) - 1)
        found = self.digests[at] == tokens
        units = np.where(found, self.units[at], -1)
        return np.where(found, self.counts[at], -1), np.where(units < 0, self.shared[groups], units), units >= 0

    def of_units(self) -> Vocabulary:
        """The part that tells units apart, which is much smaller."""
        own = self.units >= 0
        return Vocabulary(self.tokens, self.distinct, self.digests[own], self.counts[own], self.units[own],
                          self.shared, self.sizes)

    def renumbered(self, order: np.ndarray) -> Vocabulary:
        """The same words with the units in another order."""
        place = np.empty(_UNITS, dtype=np.int64)
        place[order] = np.arange(_UNITS)
        return Vocabulary(self.tokens, self.distinct, self.digests, self.counts,
                          np.where(self.units < 0, -1, place[self.units]), place[self.shared], self.sizes[order])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Vocabulary of a stored table from :func:`count_words`."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    room, least = COUNTED, None
    for row in levels:
        room -= row.words
        if room < 0:
            break
        least = row.level
    table = counts.where(level >= least).toArrow() if least is not None else counts.limit(0).toArrow()
    digests = table["digest"].to_numpy().view(np.uint64)
    order = np.argsort(digests)
    digests, n, letters = digests[order], table["n"].to_numpy()[order], table["letters"].to_numpy()[order]
    units = np.full(len(digests), -1)
    own = np.lexsort((digests, -n))[:_WORDS]
    units[own] = np.arange(len(own))
    groups = counts.groupBy("letters").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    sizes = np.ones(_UNITS)
    sizes[:len(own)] += n[own]
    for g in groups:
        sizes[_WORDS + g.letters] += g.n + g.words
    np.subtract.at(sizes, _WORDS + letters[own], n[own] + 1)
    return Vocabulary(sum(g.n for g in groups), sum(g.words for g in groups), digests, n, units,
                      np.arange(_WORDS, _UNITS), sizes)


def _before(units: np.ndarray, lengths: np.ndarray, distance: int) -> np.ndarray:
    """The unit ``distance`` tokens earlier in the same text, or ``_UNITS`` before its start."""
    place = np.arange(len(units)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.where(place >= distance, np.roll(units, distance), _UNITS)


def _neighbours(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """For each unit, the mean of random vectors that stand for the units beside it."""
    rng = np.random.default_rng(5)
    left, right = (rng.standard_normal((_UNITS + 1, CONTEXT)).astype(np.float32) for _ in range(2))
    shipped = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXT, _UNITS + 1))
        for block in text_blocks(batches, "text"):
            tokens, groups, lengths = read_tokens(block.column("text"))
            _, units, _ = shipped.value.look_up(tokens, groups)
            before = _before(units, lengths, 1)
            for i in range(CONTEXT):
                total[i] += np.bincount(units, left[before, i], _UNITS + 1) + np.bincount(before, right[units, i], _UNITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    sums = texts.select("text").mapInArrow(add, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums))
    total = sums.treeReduce(np.add).reshape(CONTEXT, _UNITS + 1).T[:_UNITS]
    return total / vocabulary.sizes[:, None]


def similar_halves(vectors: np.ndarray) -> np.ndarray:
    """Order in which neighbouring runs of ``WIDTH`` rows are alike: halves along the widest direction, again and again."""

    def split(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= WIDTH:
            return rows
        apart = vectors[rows] - vectors[rows].mean(0)
        widest = np.linalg.eigh(apart.T @ apart)[1][:, -1]
        rows = rows[np.argsort(apart @ widest, kind="stable")]
        return np.concatenate([split(rows[:len(rows) // 2]), split(rows[len(rows) // 2:])])

    return split(np.arange(len(vectors)))


def _features(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Bigram, skip and trigram features of the two units before a token, as numbers."""
    one, two = one.astype(np.uint64), two.astype(np.uint64)
    return np.stack([one << np.uint64(2), (two << np.uint64(2)) + np.uint64(1),
                     (one << np.uint64(20)) + (two << np.uint64(2)) + np.uint64(2)])


class Model:
    """Hashed weights of the softmaxes; all tokens of a call are handled in steps of ``STEP_TOKENS``."""

    def __init__(self, sizes: np.ndarray):
        self.bias = []
        for level in range(LEVELS):
            table = sizes.reshape(WIDTH ** level, WIDTH, -1).sum(2)
            self.bias.append(np.log(table / table.sum(1)[:, None]).astype(np.float32))
        self.weights = np.zeros((LEVELS, ROWS, WIDTH), dtype=np.float32)

    def _steps(self, units: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """For each step and softmax: its tokens, level, weight rows, chances of each answer, and right answers."""
        one, two = _before(units, lengths, 1), _before(units, lengths, 2)
        for at in range(0, len(units), STEP_TOKENS):
            part = slice(at, at + STEP_TOKENS)
            features = _features(one[part], two[part])
            for level, bias in enumerate(self.bias):
                node = units[part] // WIDTH ** (LEVELS - level)
                rows = mix(features ^ (node.astype(np.uint64) + np.uint64(1) << np.uint64(40))) % np.uint64(ROWS)
                rows = rows.astype(np.uint16)
                scores = bias.take(node, axis=0)
                for feature in rows:
                    scores += self.weights[level].take(feature, axis=0)
                np.exp(np.minimum(scores, 80, out=scores), out=scores)
                scores /= (scores @ np.ones(WIDTH, dtype=np.float32))[:, None]
                yield part, level, rows, scores, units[part] // WIDTH ** (LEVELS - level - 1) % WIDTH

    def log10(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of every token's unit."""
        out = np.zeros(len(units))
        for part, _, _, chances, answer in self._steps(units, lengths):
            out[part] += np.log10(np.maximum(chances[np.arange(len(answer)), answer], 1e-30))
        return out

    def learn(self, units: np.ndarray, lengths: np.ndarray, visits: np.ndarray) -> None:
        """Follow the gradient once over the tokens; a row's steps shorten with its ``visits``."""
        for _, level, rows, slope, answer in self._steps(units, lengths):
            slope[np.arange(len(answer)), answer] -= 1
            rows = rows.ravel()
            order = np.argsort(rows, kind="stable")
            begins = np.flatnonzero(np.diff(rows[order].astype(np.int32), prepend=-1))
            touched, n = rows[order[begins]].astype(np.int64), np.diff(begins, append=len(rows))
            seen = visits[level].take(touched) + n
            sums = np.add.reduceat(slope.take(order % len(answer), axis=0), begins)
            sums *= (RATE / np.sqrt(seen * n)).astype(np.float32)[:, None]
            visits[level][touched] = seen
            self.weights[level][touched] = self.weights[level].take(touched, axis=0) - sums


def _average(one: tuple, two: tuple) -> tuple:
    """Mean of two changes of the same weight rows, each counting by its visits."""
    total = np.maximum(one[1] + two[1], 1)
    share = (two[1] / total)[:, None]
    return (one[0] * (1 - share) + two[0] * share).astype(np.float16), one[1] + two[1]


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 3) -> Model:
    """Learn from all rows of ``texts`` (``text``, ``turn``): in each round from those whose ``turn`` it is."""
    context = texts.sparkSession.sparkContext
    model, shipped = Model(vocabulary.sizes), context.broadcast(vocabulary.of_units())
    for turn in range(rounds):
        start = context.broadcast(model)

        def follow(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own = Model(shipped.value.sizes)
            own.weights, visits = start.value.weights.copy(), np.zeros((LEVELS, ROWS), dtype=np.float32)
            for block in text_blocks(batches, "text"):
                tokens, groups, lengths = read_tokens(block.column("text"))
                own.learn(shipped.value.look_up(tokens, groups)[1], lengths, visits)
            change = (own.weights - start.value.weights).astype(np.float16).reshape(-1, WIDTH)
            visits = visits.ravel()
            for at in range(0, len(visits), _BLOCK):
                if visits[at:at + _BLOCK].any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at]), pa.array([change[at:at + _BLOCK].tobytes()]),
                         pa.array([visits[at:at + _BLOCK].tobytes()])], ["at", "change", "visits"])

        changes = (texts.where(F.col("turn") == turn).select("text")
                   .mapInArrow(follow, "at long, change binary, visits binary").rdd
                   .map(lambda r: (r.at // _BLOCK, (np.frombuffer(r.change, np.float16).reshape(-1, WIDTH),
                                                   np.frombuffer(r.visits, np.float32))))
                   .reduceByKey(_average))
        for block, (change, _) in changes.collect():
            model.weights.reshape(-1, _BLOCK, WIDTH)[block] += change
        start.unpersist()
    return model


def score_texts(docs: DataFrame, learn_from: DataFrame, rounds: int = 3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by a model trained on ``learn_from`` (the same columns).

    Returns one row per input row: ``doc_id``; ``n_tokens`` (words and one
    end); ``n_known``, those that occur in the training texts; ``train_tokens``;
    ``base_score``, the log10 probability under add-one smoothed word counts;
    and ``score``, that under the model.  Null texts count as empty.  Ids may
    repeat or be null; other columns are not read.  Without training texts every
    word is unknown, and the scores are those of equal chances.
    """
    spark = docs.sparkSession
    turn = F.pmod(F.xxhash64(id_col, F.lit(3)), F.lit(rounds)).alias("turn")
    texts = learn_from.select(F.col(text_col).alias("text"), turn)
    folder = work_dir(spark, "language-model")
    count_words(texts).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = _vocabulary(counts)
    if vocabulary.tokens:
        vocabulary = vocabulary.renumbered(similar_halves(_neighbours(texts, vocabulary.of_units())))
    model = train(texts, vocabulary, rounds) if vocabulary.tokens else Model(vocabulary.sizes)
    shipped = spark.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trained = shipped.value
        per_token = np.log10(words.tokens + words.distinct + 1)
        in_unit = np.log10(words.sizes)
        for block in text_blocks(batches, "text"):
            tokens, groups, lengths = read_tokens(block.column("text"))
            counts, units, own = words.look_up(tokens, groups)
            part = np.log10(np.maximum(counts, 0) + 1)
            scores = trained.log10(units, lengths) + np.where(own, 0, part - in_unit[units])
            begins, rare = np.cumsum(lengths) - lengths, counts < 0
            ends = np.append(0, np.cumsum(np.add.reduceat(rare, begins, dtype=np.int32))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                block.column("row"), block.column("doc_id"), pa.array(lengths),
                pa.array(np.add.reduceat(~rare, begins, dtype=np.int64)),
                pa.array(np.add.reduceat(part, begins) - lengths * per_token), pa.array(np.add.reduceat(scores, begins)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[rare].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    rows.mapInArrow(score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
                           "rare array<long>").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    # Counts of rare words, which did not travel to the tasks, add to both scores alike.
    rest = (scores.select("row", F.explode("rare").alias("digest")).join(counts, "digest").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("part")))
    more = F.coalesce("part", F.lit(0.0))
    return scores.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
