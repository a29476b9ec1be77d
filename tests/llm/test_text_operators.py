"""Operators on one document at a time: language, tokens, packing, URLs, benchmark text."""

import os
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rivulet.llm import decontamination, language_id, packing, token_counts, tokenizing, url_filter
from rivulet.llm.tokenizing import WordEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, hits string, score string"
#: Made-up texts with what tokenizers and word rules may trip over.
ODD = [None, "", " ", "a", "x \u00a0\n\n y", "caf\u00e9 e\u0301 \u65e5\u672c\u8a9e", "it's 12 <|endoftext|>here", "A" * 3000,
       "one two\tthree  four \r\n", "!\x1cb \x1f", "\U0001f600 ok", "same text", "same text"]


@cache
def loaded(path):
    return Tokenizer.from_file(path), WordEncoder(path)


def rows(texts):
    return [(i, t, "h", "s") for i, t in enumerate(texts)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'\u00e9e\u0301 1.!\t\n\r\x0b\x1c\x85\u00a0\u2003\u3000\u65e5\u03a3\u0130<|>"), max_size=24), max_size=4))
def test_ids_equal_the_librarys(name, texts):
    library, encoder = loaded(f"{TOKENIZERS}/{name}")
    texts = texts + [t for t in ODD if t is not None]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i.tolist() for i in encoder.ids(texts)] == want
    assert encoder.counts(texts) == [len(i) for i in want]


def test_token_counts_and_cache(spark, tmp_path):
    docs = spark.createDataFrame(rows(ODD), DOCS)
    path, cache = f"{TOKENIZERS}/byte_bpe_50k.json", str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    want = sorted((i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 512)
                  for i, t in enumerate(ODD))
    for _ in range(2):  # the second time every text is known
        assert sorted(map(tuple, token_counts.count_tokens(docs, path, cache).collect())) == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD})
    assert token_counts.count_tokens(docs.limit(0), path, cache).count() == 0


def test_tokenizers_are_told_apart_by_contents(spark, tmp_path):
    """A file that is replaced, and another one of the same name, within one session."""
    docs, cache, want = spark.createDataFrame(rows(ODD), DOCS), str(tmp_path / "cache"), {}
    (tmp_path / "other").mkdir()
    for name, path in (("byte_bpe_50k.json", tmp_path / "words.json"), ("word_bpe_49k.json", tmp_path / "words.json"),
                       ("byte_bpe_50k.json", tmp_path / "other" / "words.json")):
        path.write_bytes(open(f"{TOKENIZERS}/{name}", "rb").read())
        library = Tokenizer.from_file(str(path))
        want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, str(path), cache).collect()}
        assert got == want
        pieces = packing.token_pieces(docs, str(path)).groupBy("doc_id").sum("length").collect()
        assert {r.doc_id: r[1] - 1 for r in pieces} == want


@pytest.mark.parametrize("texts", [ODD + ["word " * n for n in (3, 9, 100, 2046, 2047, 2048, 5000)] * 3, []])
def test_packing_is_a_round_trip(spark, tmp_path, texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    packed = packing.pack_documents(spark.createDataFrame(rows(texts), DOCS), path, str(tmp_path / "pieces")).collect()
    library, ids, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and len(r.ids) == 4 * r.length
        ids[r.doc_id] += memoryview(r.ids).cast("I").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 2048


def test_workers_keep_no_words_after_packing(spark):
    def words_held(batches):
        for batch in batches:
            batch["held"] = sum(len(e._known) + len(e._parts) - 1 for e in tokenizing._LOADED.values() if isinstance(e, WordEncoder))
            yield batch[["held"]]

    docs = spark.range(0, 4000, 1, 8).selectExpr("id as doc_id", "concat('word', id, ' text', id) as text")
    assert packing.token_pieces(docs, f"{TOKENIZERS}/word_bpe_49k.json").selectExpr("count(distinct doc_id)").first()[0] == 4000
    assert spark.range(0, 64, 1, 8).mapInPandas(words_held, "held long").selectExpr("max(held)").first()[0] <= 0


def test_packing_plan_uses_every_piece_once():
    import numpy as np

    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.geometric(0.004, 30_000).clip(1, 2048), minlength=2049)
    plan, used = packing.plan_sequences(histogram), Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 2048 and times > 0
        for n in pattern:
            used[n] += times
    assert [used[n] for n in range(2049)] == histogram.tolist()
    tokens = int((histogram * np.arange(2049)).sum())
    assert sum(t for _, t in plan) * 2048 < 1.02 * tokens


def brute_hits(text, items, n):
    """Word places that lie in any window of any item, and the items found."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, places, found = cut(text), set(), set()
    for item, body in items:
        body = cut(body)
        for i in range(max(1, len(body) - n + 1) if body else 0):
            gram = body[i:i + n]
            for j in range(len(own) - len(gram) + 1):
                if own[j:j + len(gram)] == gram:
                    places.update(range(j, j + len(gram)))
                    found.add(item)
    return len(own), len(places), sorted(found)


@pytest.mark.parametrize("max_set_bytes", [1 << 20, 60])
def test_benchmark_text_equals_brute_force(spark, max_set_bytes):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["aa", "Bb", "c1", "\u00c9t\u00e9", "d-e"]) for _ in range(n))
    items = [(str(i), text(rng.choice([0, 1, 3, 5, 9]))) for i in range(10)] + [("x", None), ("1", "aa aa aa bb")]
    texts = ODD + [text(rng.randrange(60)) for _ in range(40)]
    docs, bench = spark.createDataFrame(rows(texts), DOCS), spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark_text(docs, bench, n=4, max_set_bytes=max_set_bytes).collect()
    got = {r.doc_id: (r.hits.n_words, sum(s.end - s.begin for s in r.hits.spans), r.hits["items"]) for r in found}
    assert got == {i: brute_hits(t, items, 4) for i, t in enumerate(texts)}
    clean = decontamination.remove_benchmark_text(docs, bench, n=4)
    assert {r.doc_id for r in clean.collect()} == {i for i, g in got.items() if not g[2]}
    assert clean.columns == docs.columns
    cut = decontamination.remove_benchmark_text(docs, bench, whole_documents=False, n=4).collect()
    for r in cut:
        assert len(decontamination.words(r.text)) == got[r.doc_id][0] - got[r.doc_id][1]


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    cases = [("http://a.example.NET/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("https://example.net/de#x", "example.net", "/de", "net/", "block"),
             ("http://myexample.com/de/1", "myexample.com", "/de/1", None, "allow"),
             ("http://www.example.com/de/", "www.example.com", "/de/", "example.com/de/", "block"),
             ("x.org/fr/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
             ("http://x.org?u=/fr/", "x.org", "", None, "allow"), ("a://b://c.net/", "b:", "//c.net/", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    got = url_filter.filter_pages(pages, rules).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in got] == cases
    assert url_filter.filter_pages(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.filter_pages(pages, []).collect()} == {"allow"}


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    speech = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ver", "ein"], "zz": ["\u0430\u0431", "\u0432\u0433", "\u0434\u0435", "\u0436\u0437"]}
    text = lambda lang, n: " ".join("".join(rng.choices(speech[lang], k=rng.randint(1, 4))) for _ in range(n))
    table = [(i, text(lang, rng.randint(5, 60)), lang) for i, lang in enumerate(list(speech) * 60)]
    odd = [(1000, None, "xx"), (1001, "", None), (1002, "12 !?", "yy"), (1003, "\u65e5\u672c\u8a9e " * 50, None)]
    docs = spark.createDataFrame(table + odd, "doc_id long, text string, lang string")
    model = language_id.fit_centroids(docs.where("doc_id % 5 <> 0"), per_language=30)
    assert Counter(model.langs) == {"xx": 4, "yy": 4, "zz": 4}
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    held = [(got[i].lang_pred == lang) and not got[i].rejected for i, _, lang in table if i % 5 == 0]
    assert sum(held) >= 0.97 * len(held)
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert all(got[i].rejected for i in (1000, 1001, 1002, 1003))
    empty = language_id.fit_centroids(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_unlearned_language_of_the_same_alphabet_is_rejected(spark):
    # Made-up languages; every one has some syllables of the others.
    rng = random.Random(6)
    speech = {"xx": "ka to mi ru ne so", "yy": "sch ung ver ein mi so", "new": "ol agh bre dui ka ein"}
    text = lambda lang: " ".join("".join(rng.choices(speech[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(20, 60)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(speech) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_centroids(docs.where("lang <> 'new' and doc_id % 5 <> 0"))
    got = language_id.identify_languages(docs.where("lang = 'new' or doc_id % 5 = 0"), model).collect()
    assert sum(r.rejected for r in got if r.lang == "new") >= 95
    assert sum(r.rejected for r in got if r.lang != "new") <= 2


def test_copies_do_not_displace_other_labelled_texts(spark):
    copies = spark.range(200_000).selectExpr("'ka to mi' as text", "'xx' as lang")
    others = spark.range(200).selectExpr("concat('ru ', translate(id, '0123456789', 'abcdefghij')) as text", "'xx' as lang")
    assert len(language_id.fit_centroids(copies.union(others), per_language=100, centroids=100).langs) == 100


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Ab c\u00e9, d. " * 50 + "x"
    want = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "_STRIDE", 7)
    assert (language_id.gram_counts(text) == want).all()
