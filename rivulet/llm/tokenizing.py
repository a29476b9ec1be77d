"""Token ids of whole texts, with each distinct word encoded once per task.

Byte-pair merges never cross white space in the supported tokenizers, so a
text's ids are the ids of its words in order.  A word that was seen before
costs one dictionary lookup; new words are encoded together, where possible
from parts that were seen before.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession

#: Unicode White_Space, which the tokenizers' ``\s`` matches.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words held per task; later new words are encoded again when they recur.
MAX_WORDS = 1_000_000


class WordEncoder:
    """Ids of texts under a ``tokenizers`` JSON file (a path or its contents), without added special tokens.

    Special strings inside a text are treated as the library's default does.
    A tokenizer whose words are not known to be independent encodes each
    text whole.
    """

    def __init__(self, source: str | bytes):
        from tokenizers import Tokenizer

        text = (source if isinstance(source, bytes) else Path(source).read_bytes()).decode()
        self._tokenizer = Tokenizer.from_str(text)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {"": b""}
        self._parts: dict[str, bytes] = {}
        self._part = None
        spec = json.loads(text)
        kinds = _kinds(spec.get("pre_tokenizer"))
        if _affixes(spec):
            self._word = None
        elif kinds == ["ByteLevel"] and not spec.get("normalizer"):
            # A leading space belongs to the word after it.
            self._word, self._glue = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"), ""
        elif kinds == ["Split", "ByteLevel"] and _drops_space(spec):
            self._word, self._glue = re.compile(f"[^{_SPACE}]+"), " "
            self._part = regex.compile(_split(spec)["pattern"]["Regex"])
            self._special = [t["content"].lower() for t in spec["added_tokens"]]
        else:
            self._word = None
        self._joinable = re.compile(f"[{_SPACE}].*[^{_SPACE}]", re.S)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self._word is None:
            found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
            return [np.array(e.ids, dtype=np.uint32) for e in found]
        if self._glue:
            return self._gather(texts)
        words = [self._word.findall(t) for t in texts]
        ids = self._lookup(set(chain.from_iterable(words)))
        return [np.frombuffer(b"".join(map(ids, w)), np.uint32) for w in words]

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if self._word is None or self._glue:
            return [len(i) for i in self.ids(texts)]
        words = [self._word.findall(t) for t in texts]
        ids = self._lookup(set(chain.from_iterable(words)))
        return [sum(map(len, map(ids, w))) // 4 for w in words]

    def forget_words(self) -> None:
        """Give back the memory of the words seen so far; a worker outlives its task and then serves other steps."""
        self._known, self._parts = {"": b""}, {}
        pa.default_memory_pool().release_unused()

    def _gather(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts whose white space only separates words: each distinct word is looked up once."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        found = list(map(self._lookup(distinct), distinct))
        ids = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        code = words.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[code]))
        shift = (np.cumsum(sizes) - sizes)[code] - ends[:-1]  # from a word's place in the texts to its ids
        ids = ids[np.repeat(shift, sizes[code]) + np.arange(ends[-1])]
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1]]) if texts else []

    def _lookup(self, words: Iterable[str]) -> Callable[[str], bytes]:
        """A function that gives the ids of each of the distinct ``words`` as 32-bit integers."""
        known = self._known
        new = [w for w in words if w not in known]
        encoded = self._encode_by_part(new) if self._part else self._encode(new)
        if len(known) + len(encoded) <= MAX_WORDS:
            known.update(encoded)
            return known.__getitem__
        return lambda w: encoded[w] if w in encoded else known[w]

    def _encode_by_part(self, words: list[str]) -> dict[str, bytes]:
        """Encode words from their letters, digits and marks, which recur far more often than whole words.

        Only ASCII words without special strings are cut; the tokenizer takes the others whole.
        """
        plain = [w for w in words if w.isascii() and w.isprintable()]
        text = " ".join(plain).lower()
        if any(s in text for s in self._special):
            plain = [w for w in plain if not any(s in w.lower() for s in self._special)]
        text = " ".join(plain)
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        parts = list(map(self._part.findall, text.split(" "))) if plain else []
        if len(self._parts) > MAX_WORDS:
            self._parts.clear()
        tokenize = self._tokenizer.model.tokenize
        for part in set(chain.from_iterable(parts)).difference(self._parts):
            self._parts[part] = array("I", [t.id for t in tokenize(part)]).tobytes()
        out = {w: b"".join(map(self._parts.__getitem__, p)) for w, p in zip(plain, parts, strict=True)}
        return out | self._encode([w for w in words if w not in out])

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """Encode words in one run of text each, cut apart by token offsets."""
        alone = [w for w in words if not (self._glue or self._joinable.fullmatch(w))]
        alone_set = set(alone)
        runs = [w for w in words if w not in alone_set]
        out = {w: array("I", e.ids).tobytes() for w, e in
               zip(alone, self._tokenizer.encode_batch(alone, add_special_tokens=False))}
        for at in range(0, len(runs), 64):
            part = runs[at:at + 64]
            found = self._tokenizer.encode(self._glue.join(part), add_special_tokens=False)
            ends = np.cumsum([len(w) + len(self._glue) for w in part])
            starts = np.fromiter((o[0] for o in found.offsets), np.int64, len(found.ids))
            cuts = np.searchsorted(starts, ends)
            ids, begin = array("I", found.ids), 0
            for word, end in zip(part, cuts.tolist()):
                out[word] = ids[begin:end].tobytes()
                begin = end
        return out


#: Encoders of this process by the digest of their file; the last two are kept.
_LOADED: dict[str, object] = {}


class ShippedTokenizer:
    """A tokenizer file sent to all executors by its contents, so that its name and later changes do not matter."""

    def __init__(self, spark: SparkSession, path: str):
        contents = Path(path).read_bytes()
        self.digest, self.is_sentencepiece = hashlib.sha256(contents).hexdigest(), path.endswith(".model")
        self._contents = spark.sparkContext.broadcast(contents)

    def load(self):
        """The :class:`WordEncoder`, or the sentencepiece model, of this process."""
        if self.digest not in _LOADED:
            while len(_LOADED) > 1:
                del _LOADED[next(iter(_LOADED))]
            if self.is_sentencepiece:
                import sentencepiece

                _LOADED[self.digest] = sentencepiece.SentencePieceProcessor(model_proto=self._contents.value)
            else:
                _LOADED[self.digest] = WordEncoder(self._contents.value)
        return _LOADED[self.digest]

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if self.is_sentencepiece:
            return [len(ids) for ids in self.load().encode(texts, num_threads=1)]
        return self.load().counts(texts)


def _kinds(pre: dict | None) -> list[str]:
    if not pre:
        return []
    return [p["type"] for p in pre["pretokenizers"]] if pre["type"] == "Sequence" else [pre["type"]]


def _affixes(spec: dict) -> bool:
    """Whether an added token or prefix setting looks beyond its own word."""
    text = json.dumps(spec.get("pre_tokenizer"))
    return '"add_prefix_space": true' in text or any(
        t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])


def _split(spec: dict) -> dict:
    return next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")


def _drops_space(spec: dict) -> bool:
    """Whether white space only separates words, as a removed split pattern without it."""
    split = _split(spec)
    return split["behavior"] == "Removed" and split["invert"] and "[^\\s" in split["pattern"].get("Regex", "")
