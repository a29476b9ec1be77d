"""Every stage of the corpus pipeline against a brute-force check of what it promises."""

import os
import re
from collections import defaultdict

import corpus_pipeline
from tokenizers import Tokenizer

from rivulet.session import work_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def windows(words, n):
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_stages(spark, tiny):
    docs, folder, kept = spark.read.parquet(f"{tiny}/documents.parquet"), work_dir(spark, "test-corpus"), []
    columns = docs.columns
    kept.append({r.doc_id: r.text for r in docs.collect()})
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tiny).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i < 4:
            assert docs.columns == columns
            kept.append({r.doc_id: r.text for r in docs.collect()})
    given, known, lined, single, clean = kept

    assert all(given[i] == text for i, text in known.items()) and len(known) > 0.9 * len(given)
    assert all(not re.search(r"[^\W\d_]{3}", given[i] or "") for i in given.keys() - known.keys() if len(given[i] or "") < 20)

    lines = [line for text in lined.values() for line in (text or "").split("\n") if line]
    assert len(set(lines)) == len(lines)
    assert set(lines) <= {line for text in known.values() for line in (text or "").split("\n")}
    before = {line for text in known.values() for line in (text or "").split("\n") if line}
    assert len(before) * 0.6 < len(lines) <= len(before)

    sets = {i: windows(re.findall(r"[^\x20\x09-\x0D]+", lower(t)), 5) for i, t in lined.items()}
    similar = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    assert all(single[i] == lined[i] for i in single)
    assert not any(similar(sets[i], sets[j]) for i in single for j in single if i < j)
    assert all(any(similar(sets[i], sets[j]) for j in lined if j != i) for i in lined.keys() - single.keys())

    found = set()
    for item in spark.read.parquet(f"{tiny}/benchmark.parquet").collect():
        found |= windows(WORD.findall(lower(item.text)), 10)
    leaks = {i for i, t in single.items() for n in {len(w) for w in found} if windows(WORD.findall(lower(t)), n) & found}
    assert clean == {i: t for i, t in single.items() if i not in leaks}

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in docs.collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in clean.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(p for _, p in sorted(pieces[i])) == b"".join(n.to_bytes(4, "little") for n in ids)
    assert pieces.keys() == clean.keys()
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048
