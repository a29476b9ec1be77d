"""Whitened embeddings, fill-in-the-middle texts and language-model scores."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.llm import fill_in_middle, maxent_scoring, queries, whitening

DOCS = "doc_id long, text string, row string, score string"
#: Made-up texts: markers, odd white space, no words, one long word, many short pieces.
TEXTS = [None, "", "  ", "one two  three\n", "<P>marked text", "é 日本 \U0001f600\t x ", "A" * 20_000,
         "word " * 9_000, "same text here", "same text here", "a<", "S> b <", "x\x0b\x0cy\x1cz  w"]
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text):
    """``n``, form, characters of prefix and middle, and the new text, with regular expressions."""
    text, digest = text or "", sha(f"42:{'' if doc_id is None else doc_id}")
    units, (a, b, c, d) = UNITS.findall(text), (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if d % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_a_plain_version(spark):
    rows = [(i, t, "r", "s") for i, t in enumerate(TEXTS * 4)] + [(None, "no id here", "r", "s"), (3, "id again", "r", "s")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    pieces = fill_in_middle.rearranged_pieces(docs)
    want = [(i, *rearranged(i, t), t or "") for i, t, *_ in rows]
    got = [tuple(r) for r in fill_in_middle.text_digests(pieces).collect()]
    assert sorted(got, key=repr) == sorted(((*w[:5], sha(w[5]), sha(w[6])) for w in want), key=repr)
    texts = [tuple(r) for r in fill_in_middle.join_pieces(pieces).collect()]
    assert sorted(texts, key=repr) == sorted(((w[0], w[2], w[5]) for w in want), key=repr)
    assert {w[2] for w in want} == {"plain", "spm", "psm"}
    assert fill_in_middle.text_digests(fill_in_middle.rearranged_pieces(docs.limit(0))).count() == 0


def test_fill_in_middle_of_stored_documents(spark, odd):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in queries.fill_in_middle_digests(spark, odd).collect():
        *facts, text = rearranged(r.doc_id, docs[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == facts
        assert (r.output_sha256, r.restored_sha256) == (sha(text), sha(docs[r.doc_id] or ""))


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 12), st.integers(1, 60), st.integers(0, 10_000))
def test_rank_one_updates_give_the_scatter(size, rows, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (rows, size)) * rng.integers(0, 2, size)  # equal rows, equal and zero variances
    halves = [whitening.Spectrum(size) for _ in range(2)]
    for i, block in enumerate(np.array_split(vectors, 5)):
        if len(block):
            halves[i % 2].add(block)
    one, two = halves
    if two.n:
        one.join(two.n, two.sums, two.values, two.vectors)
    centred = vectors - vectors.mean(0)
    scale = 1 + np.abs(centred).sum()
    assert (one.n, one.sums.tolist()) == (rows, vectors.sum(0).tolist())
    assert np.abs(one.vectors * one.values @ one.vectors.T - centred.T @ centred).max() < 1e-10 * scale
    assert np.abs(one.vectors.T @ one.vectors - np.eye(size)).max() < 1e-9


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_whitening_equals_a_dense_decomposition(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = {i: (((n * v - sums) ** 2).sum(), (v - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1]))
            for (i, _), v in zip(rows, x)}
    got = queries.whitened_embeddings(spark, folder).collect()
    assert len(got) == 4 * len(rows)
    turned = {}
    for r in got:
        deviation, places = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        place = places[r.component - 1]
        if abs(place) > 1e-3:  # one sign for all rows of a component
            assert turned.setdefault(r.component, np.sign(place * r.whitened)) == np.sign(place * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(place), abs=1e-8)


def test_whitening_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, x string, n string"
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [1.0, math.nan]), (5, [math.inf, 0.0]), (6, [1e30, 0.0]), (7, [1.0])]
    good = [(None, [0.0, 5.0]), (8, [1.0, 5.0]), (8, [1.0, 5.0]), (9, [2.0, 5.0])]
    rows = [(*r, "x", "n") for r in odd + good]
    got = whitening.whitened_components(spark.createDataFrame(rows, schema)).collect()
    first = sorted((r.vec_id or 0, round(abs(r.whitened), 6), r.deviation) for r in got if r.component == 1)
    assert first == [(0, 1.224745, 768 ** 2), (8, 0, 0), (8, 0, 0), (9, 1.224745, 768 ** 2)]
    assert {(r.whitened, r.explained) for r in got if r.component == 2} == {(None, 0.0)}
    assert whitening.whitened_components(spark.createDataFrame(rows[:6], schema)).count() == 0
    alone = whitening.whitened_components(spark.createDataFrame(rows[8:9], schema)).collect()
    assert [(r.whitened, r.deviation) for r in alone] == [(None, 0)] * 2


def words(text):
    return [*WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), ""]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("abABéÉ \t\n\x0b\x1c .")), max_size=8))
def test_tokens_are_told_apart_like_words(texts):
    digests, groups, lengths = maxent_scoring.read_tokens(pa.array(["cut off", *texts], pa.string())[1:])
    want = [w for t in texts for w in words(t)]
    assert lengths.tolist() == [len(words(t)) for t in texts]
    assert len(set(zip(want, digests.tolist()))) == len(set(want)) == len(set(digests.tolist()))
    assert len(set(zip(want, groups.tolist()))) == len(set(want))


def test_model_is_a_distribution():
    rng = np.random.default_rng(3)
    units, lengths = rng.integers(0, 40, 5000), np.array([2000, 0, 3000])
    model = maxent_scoring.Model(np.ones(16 ** 3))
    before = model.log10(units, lengths)
    model.learn(units, lengths, np.zeros(model.weights.shape[:2], dtype=np.float32))
    assert model.log10(units, lengths).sum() > before.sum()
    history = [units[7], units[8]]
    chances = [10 ** model.log10(np.array([*history, u]), np.array([3]))[2] for u in range(16 ** 3)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("counted", [1 << 20, 500])
def test_scores_of_stored_documents(spark, odd, monkeypatch, counted):
    """With 500 counted words, most counts are joined instead."""
    monkeypatch.setattr(maxent_scoring, "COUNTED", counted)
    texts = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = queries.document_scores(spark, odd).collect()
    counts = Counter(w for r in got if not r.held_out for w in texts[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    for r in got:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)
    assert np.mean([r.score > r.base_score for r in held]) > 0.95


def test_scores_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b", "r", "s"), (None, None, "r", "s")], DOCS)
    assert maxent_scoring.score_texts(docs.limit(0), docs).count() == 0
    got = maxent_scoring.score_texts(docs, docs.limit(0)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert all(r.score < 0 for r in got)
