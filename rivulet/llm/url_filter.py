"""Allow and block rules for URLs, probed in a sorted array of key digests.

The rules are written once as a sorted array of 64-bit xxhash keys with their
full strings beside it.  Spark ships the file to every executor, where tasks
map it into memory (one copy per machine), probe a batch of candidate strings
with one binary search, and confirm each hit against the stored string.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VERDICTS = ("allow", "block")


def write_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The rule file's bytes, from ``(verdict, host + path)`` pairs such as ``("block", "net/")``.

    Of a rule that is given twice, the last verdict holds.
    """
    named = {text.encode(): VERDICTS.index(verdict) for verdict, text in rules}
    keyed = sorted((xxhash.xxh64_intdigest(text), text, verdict) for text, verdict in named.items())
    lengths = sorted({len(text.decode().partition("/")[2]) + 1 for text in named if b"/" in text}
                     | ({0} if any(b"/" not in text for text in named) else set()))
    head = np.array([len(keyed), len(lengths), *lengths], dtype=np.uint64)
    keys = np.array([k for k, _, _ in keyed], dtype=np.uint64)
    ends = np.cumsum([0] + [len(t) for _, t, _ in keyed]).astype(np.uint64)
    verdicts = bytes(v for _, _, v in keyed)
    return head.tobytes() + keys.tobytes() + ends.tobytes() + verdicts + b"".join(t for _, t, _ in keyed)


class RuleFile:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, dtype=np.uint8, mode="r")
        n, k = (int(x) for x in raw[:16].view(np.uint64))
        words = raw[16:16 + 8 * (k + 2 * n + 1)].view(np.uint64)
        self.path_lengths = [int(x) for x in words[:k]]
        self.keys, self.ends = words[k:k + n], words[k + n:]
        rest = raw[16 + 8 * (k + 2 * n + 1):]
        self.verdicts, self.strings = rest[:n], rest[n:]

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Index of the rule equal to each candidate, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.keys, keys)
        found = np.full(len(candidates), -1)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys) if len(self.keys) else ():
            rule = int(at[i])
            while rule < len(self.keys) and self.keys[rule] == keys[i]:  # digests may collide
                if self.text(rule) == candidates[i]:
                    found[i] = rule
                    break
                rule += 1
        return found

    def text(self, rule: int) -> bytes:
        return self.strings[int(self.ends[rule]):int(self.ends[rule + 1])].tobytes()


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def _candidates(host: str, path: str, lengths: list[int]) -> list[bytes]:
    """Every rule that could fit: the host and its parent domains, with each path beginning."""
    labels = host.split(".") if host else []
    parents = [".".join(labels[i:]) for i in range(len(labels))]
    return [(p + path[:n]).encode() for p in parents for n in lengths if n <= len(path)]


@lru_cache(maxsize=4)
def _open_rules(path: str) -> RuleFile:
    return RuleFile(path)


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Send the rules to all executors; returns the name to judge URLs with."""
    content = write_rules(rules)
    name = f"url-rules-{uuid.uuid4().hex}"  # Spark takes each name once
    folder = tempfile.mkdtemp(prefix="url-rules-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    path = Path(folder) / name
    path.write_bytes(content)
    spark.sparkContext.addFile(str(path))
    return name


def judge_url(url: Column, rules_name: str, default: str = "allow") -> Column:
    """``struct<host, path, rule, verdict>`` of a URL under shipped rules.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path; the longest fitting rule decides, and ``default`` where none fits.
    """

    @F.pandas_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def judge(urls: pd.Series) -> pd.DataFrame:
        rules = _open_rules(SparkFiles.get(rules_name))
        parts = [split_url(u) for u in urls]
        asked = [_candidates(h, p, rules.path_lengths) for h, p in parts]
        found = rules.find([c for own in asked for c in own])
        out, at = [], 0
        for (host, path), own in zip(parts, asked):
            hits = [int(r) for r in found[at:at + len(own)] if r >= 0]
            at += len(own)
            best = max(hits, key=lambda r: (len(rules.text(r)), rules.text(r)), default=None)
            out.append((host, path, None, default) if best is None else
                       (host, path, rules.text(best).decode(), VERDICTS[rules.verdicts[best]]))
        return pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])

    return judge(url)


def filter_pages(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of those names.

    Null URLs and those without ``://`` have an empty host and path and get the default verdict.
    """
    name = ship_rules(pages.sparkSession, rules)
    return (pages.withColumn("_judged", judge_url(F.col(url_col), name))
            .withColumns({c: F.col(f"_judged.{c}") for c in ("host", "path", "rule", "verdict")})
            .drop("_judged"))
