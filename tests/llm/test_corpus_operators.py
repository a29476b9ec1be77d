"""Operators across documents: duplicates of texts, lines and passages, similar documents, shards."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rivulet.llm import exact_dedup, line_dedup, ngram_join, sharding, substring_dedup
from rivulet.llm.components import connected_components
from rivulet.session import dropping_shuffles

DOCS = "doc_id long, text string, n long, first string, shard string"
RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghij\u00e9", k=RNG.randint(2, 7))) for _ in range(3000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "f", "s") for i, t in enumerate(texts)], DOCS)


def edited(text, changes):
    words = text.split(" ")
    for i in RNG.sample(range(len(words)), changes):
        words[i] = RNG.choice(WORDS)
    return " ".join(words)


BASE = prose(200)
ODD = [None, None, "", "", " ", "one", "one", "One", "two words", "two  words", "a b c", "x\n\ny", prose(6000)]
TEXTS = (ODD + [BASE] * 40 + [edited(BASE, RNG.randint(1, 16)) for _ in range(60)]
         + [prose(RNG.randint(1, 120)) for _ in range(80)] + [prose(14) + " " + BASE[:300] for _ in range(20)])


class Groups(dict):
    def root(self, x):
        while self.setdefault(x, x) != x:
            x = self[x]
        return x

    def link(self, a, b):
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)


def test_components_of_paths_stars_and_odd_links(spark):
    links = ([(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (7, None)]
             + [(RNG.randrange(300, 400), RNG.randrange(300, 400)) for _ in range(60)])
    want = Groups()
    for a, b in links:
        if a is not None and b is not None and a != b:
            want.link(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: want.root(n) for n in list(want)}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_exact_duplicates(spark):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[norm(t)].append(i)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, TEXTS), support=0.1).collect()}
    assert len(got) == len(TEXTS)
    for own in groups.values():
        assert {(got[i].keep_id, got[i].group_size, got[i].kept == (i == own[0])) for i in own} == {(own[0], len(own), True)}
    repeated = spark.createDataFrame([(None, "t"), (3, "t"), (3, "t"), (None, "u"), (None, "u")], "doc_id long, text string")
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(repeated).collect()) == {
        (None, 3, False): 1, (3, 3, True): 1, (3, 3, False): 1, (None, None, True): 1, (None, None, False): 1}
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_documents_equal_brute_force(spark):
    for width, percent in ((3, 90), (5, 80)):
        sets, want = [shingles(t, width) for t in TEXTS], Groups()
        for i, one in enumerate(sets):
            for j, two in enumerate(sets[:i]):
                if one and 100 * len(one & two) >= percent * len(one | two):
                    want.link(i, j)
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in ngram_join.similar_documents(table(spark, TEXTS), width, percent).collect()}
        assert got == {i: (len(s), want.root(i)) for i, s in enumerate(sets)}
    kept = ngram_join.drop_similar_documents(table(spark, TEXTS), 5, 80)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(TEXTS)) if want.root(i) == i]
    assert ngram_join.similar_documents(table(spark, [])).count() == 0


def test_long_documents_have_few_keys():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for size in (60, 400, 3000):
            grams = rng.integers(0, 2**64, size * 2 * 100 // (100 + percent), dtype=np.uint64)
            own = len(grams) * (100 - percent) // 200  # of either set alone
            one, two = np.sort(grams[own:]), np.sort(grams[:len(grams) - own])
            keys = [ngram_join.segment_keys(g, percent) for g in (one, two)]
            assert np.intersect1d(*keys).size and max(map(len, keys)) <= 90


def test_sketches_rule_out_no_similar_line(spark):
    base = prose(40)
    texts = [base, base + " more", base[:200], base[30:], base[:100] + prose(3) + base[100:], *[prose(40) for _ in range(20)], "a", "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    sketches = line_dedup.line_sketches(rows)
    pairs = sketches.toDF("a", "one").crossJoin(sketches.toDF("b", "two")).select(
        "a", "b", line_dedup.may_be_similar(F.col("one"), F.col("two"), 0.8).alias("may")).collect()
    sets = [set(line_dedup.line_shingles(t).tolist()) for t in texts]
    alike = {(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets) if len(x & y) >= 0.8 * len(x | y)}
    may = {(r.a, r.b) for r in pairs if r.may}
    assert alike <= may and len(may) < len(alike) + 20


def test_lines(spark):
    line, own = prose(40), [prose(30) for _ in range(60)]
    dense = "".join(RNG.choices("\u65e5\u672c\u8a9e\u6587\u5b57\u5217\u9577\u77ed", k=300))
    texts = ODD + [f"{own[i]}\n{edited(line, i % 2)}\n" for i in range(60)] + [dense, dense[:150] + "x" + dense[150:]]
    got = line_dedup.line_groups(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.line_no) for r in got) == [
        (i, n) for i, t in enumerate(texts) if t is not None for n in range(len(t.split("\n")))]
    place = {(r.doc_id, r.line_no): r for r in got}
    first = len(ODD)
    assert len({place[first + i, 1].line_group for i in range(60)}) == 1
    assert [i for i in range(60) if place[first + i, 1].kept] == [0]
    assert all(place[first + i, 0].kept and place[first + i, 2].kept for i in range(60))
    assert place[5, 0].kept and not place[6, 0].kept and place[7, 0].kept
    assert place[first + 60, 0].kept and not place[first + 61, 0].kept
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert left[first] == texts[first] and left[first + 1] == own[1] + "\n" and 6 not in left and left[0] is None
    assert line_dedup.line_groups(table(spark, [])).count() == 0


def test_steps_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files, before = lambda: disk.getAllFiles().size(), spark.conf.get(setting)
    held = files()
    with dropping_shuffles(spark):
        assert spark.range(1000).repartition("id").checkpoint().count() == 1000
    assert files() <= held and spark.conf.get(setting) == before


def test_lines_of_rows_with_repeated_or_null_ids(spark):
    shared, one, two = (prose(20) for _ in range(3))
    rows = [(1, f"{shared}\n{one}"), (1, f"{shared}\n{one}"), (None, f"{two}\n{shared}"), (None, f"{shared}\n{prose(20)}")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([rows[0], (None, two), (None, rows[3][1].split("\n")[1])])


def test_short_lines_without_spaces(spark):
    name = lambda letters, n: "".join(RNG.choices(letters, k=n))
    own = ([f"https://example.com/{name('abcdefghijklmnop', 7)}" for _ in range(40)]
           + [name("\u65e5\u672c\u8a9e\u6587\u5b57\u5217\u9577\u77ed\u5c71\u5ddd", 20) for _ in range(40)])
    got = line_dedup.line_groups(table(spark, own + ["\u201c" + t for t in own])).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(80))


def test_linked_lines_of_large_groups_are_found(spark):
    line = prose(40)
    lines = [edited(line, 2) for _ in range(120)]
    lines = sorted({*lines, *(edited(t, 1) for t in lines)})
    sets, want = [{t[i:i + 5] for i in range(len(t) - 4)} for t in lines], Groups()
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if len(one & two) >= 0.8 * len(one | two):
                want.link(i, j)
    got = line_dedup.line_groups(table(spark, lines)).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i in range(len(lines)) if want.root(i) == i}


def test_repeated_passages(spark):
    passage = prose(55)
    texts = [None, "", "short", "ab " * 500] + [f"{prose(50 + i)} {passage} {prose(50)}" for i in range(20)]
    texts += [prose(100) for _ in range(50)] + [prose(40_000)]
    got = substring_dedup.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(range(4, 24))
    assert {r.keep_id for r in got} == {4} and [r.doc_id for r in got if r.kept] == [4]
    for r in got:
        # Two documents may go on alike for some letters beyond the passage.
        assert texts[r.doc_id].encode()[r.start + 24:r.start + r.length - 24] in passage.encode()
    assert substring_dedup.repeated_passages(table(spark, [])).count() == 0


def test_passages_of_repeated_rows(spark):
    passage = prose(80)
    texts = [f"{prose(40)} {passage} {prose(40)}" for _ in range(2)] + [prose(100)]
    once = table(spark, texts)
    found = lambda docs: Counter(map(tuple, substring_dedup.repeated_passages(docs).collect()))
    alone = found(once)
    assert {r[0] for r in alone} == {0, 1}
    assert found(once.unionByName(once)) == alone + alone


def test_chunks_are_neither_stored_nor_joined(spark):
    docs = table(spark, ["some words that two made-up documents share, " * 9] * 2)
    plan = substring_dedup.repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "Join" not in plan and plan.count("Exchange") == 4


def test_passages_against_all_common_substrings(spark):
    """Every long enough passage that brute force finds is covered, and nothing that only one document has."""
    passages = [prose(n) for n in (60, 90, 200)]
    texts = [" ".join([prose(30), *RNG.sample(passages, RNG.randint(0, 2)), prose(30)]) for _ in range(14)]
    got = defaultdict(set)
    for r in substring_dedup.repeated_passages(table(spark, texts)).collect():
        got[r.doc_id] |= set(range(r.start, r.start + r.length))
    width, texts = 40, [t.encode() for t in texts]
    runs = [{t[i:i + width] for i in range(len(t) - width + 1)} for t in texts]
    for i, text in enumerate(texts):
        others = set().union(*(r for j, r in enumerate(runs) if j != i))
        shared = {p for at in range(len(text) - width + 1) if text[at:at + width] in others for p in range(at, at + width)}
        assert len(got[i] - shared) <= 24 * len(passages)  # texts may go on alike for some letters
        assert len(shared - got[i]) <= 60 * len(passages)


def test_short_passages_of_two_documents(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))
    passages = [text(51) for _ in range(200)]
    texts = [f"{text(30)} {p} {text(30)}" for p in passages * 2]
    assert {r.doc_id for r in substring_dedup.repeated_passages(table(spark, texts)).collect()} == set(range(400))


def test_every_part_of_a_passage_is_kept_once(spark):
    half, rest = prose(100), prose(100)
    texts = [prose(50), f"{half} {prose(50)}"] + [f"{prose(30)} {half} {rest} {prose(30)}" for _ in range(2)]
    left = {i: t.encode() for i, t in enumerate(texts)}
    for r in sorted(substring_dedup.repeated_passages(table(spark, texts)).collect(), key=lambda r: -r.start):
        if not r.kept:
            left[r.doc_id] = left[r.doc_id][:r.start] + left[r.doc_id][r.start + r.length:]
    assert rest[60:-60].encode() in left[2] and rest[60:-60].encode() not in left[3]
    assert half[60:-60].encode() in left[1] and not any(half[60:-60].encode() in left[i] for i in (2, 3))


def test_chunks_follow_the_text(monkeypatch):
    raw = prose(5000).encode()
    ends = substring_dedup.chunk_ends(raw)
    sizes = [b - a for a, b in zip([0, *ends], ends)]
    assert ends[-1] == len(raw) and max(sizes) <= 256 and min(sizes[:-1]) >= 16
    moved = {e - 5 for e in substring_dedup.chunk_ends(b"12345" + raw)}
    assert len(set(ends) - moved) < 10
    monkeypatch.setattr(substring_dedup, "_STRIDE", 100)
    assert substring_dedup.chunk_ends(raw) == ends


def test_shards(spark):
    sizes = {i: len((t or "").encode()) + 16 for i, t in enumerate(TEXTS)}
    for blocks in (1 << 20, 500):
        rows = sharding.shard_documents(table(spark, TEXTS).drop("n"), 5, block_bytes=blocks).collect()
        assert Counter(r.doc_id for r in rows) == Counter(range(len(TEXTS)))
        slots, total = defaultdict(list), Counter()
        for r in rows:
            slots[r.shard].append(r.slot)
            total[r.shard] += sizes[r.doc_id]
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(abs(total[s] - sum(total.values()) / 5) for s in range(5)) <= max(sizes.values())
    assert sharding.shard_documents(table(spark, []), 5).count() == 0


def test_groups_beyond_the_paired_size_give_the_same_lines(spark, monkeypatch):
    line = prose(40)
    texts = [edited(line, i % 7) for i in range(90)]
    kept = lambda: sorted(r.doc_id for r in line_dedup.line_groups(table(spark, texts)).collect() if r.kept)
    paired = kept()
    monkeypatch.setattr(line_dedup, "PAIRED", 5)
    assert kept() == paired


def test_signing_lines_takes_little_memory():
    lines = [f"line {i} of a long text, made up for this test, with the number {i * i}" for i in range(14000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(lines))), pa.array(lines)], ["line_id", "line"])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in line_dedup.sign_lines(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows >= len(lines) * line_dedup.BANDS and peak < 80e6
