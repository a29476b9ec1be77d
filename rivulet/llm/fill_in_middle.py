"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into prefix, middle and suffix at unit borders, and its parts
are emitted as small pieces keyed by document and place in the new order.
Dealing pieces out by document and sorting each partition by that key (the
repartition-and-sort-within-partitions pattern) lets a task stream every new
text past, however long it is.  Restoring the texts sorts the same partitions
once more by the original order, without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Original order of the parts, by the marker before each.
_PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Bytes of a piece at most.
PIECE_BYTES = 8192
#: Pieces of one part at most: a text is shorter than 2 GB.
_PART = 1 << 32

_OWN = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
_OWN_NAMES = ["row", "doc_id", "n", "form", "prefix_chars", "middle_chars"]
PIECES = f"{_OWN}, place long, piece binary"


def unit_ends(raw: np.ndarray) -> np.ndarray:
    """End of each unit of a UTF-8 text: a word with the ASCII white space before it, or white space at the end."""
    word = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    return np.append(ends, len(raw)) if len(raw) and not word[-1] else ends


def _characters(raw: np.ndarray) -> int:
    return int(np.count_nonzero((raw & 0xC0) != 0x80))


def cut_text(doc_id: int | None, text: bytes, seed: int, percent: int, suffix_first: int) -> tuple:
    """``n`` units, ``form``, characters of prefix and middle, and the new text's parts in order.

    Borders and form follow from the document's id and the seed alone.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, transformed, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    raw = np.frombuffer(text, dtype=np.uint8)
    ends = np.append(0, unit_ends(raw))
    n = len(ends) - 1
    if not n or transformed % 100 >= percent or any(marker in text for marker in _PARTS):
        return n, "plain", None, None, [text]
    low, high = sorted((one % (n + 1), two % (n + 1)))
    begin, end = int(ends[low]), int(ends[high])
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    form = "spm" if order % 100 < suffix_first else "psm"
    parts = [SUFFIX, suffix, PREFIX, prefix] if form == "spm" else [PREFIX, prefix, SUFFIX, suffix]
    return n, form, _characters(raw[:begin]), _characters(raw[begin:end]), [*parts, MIDDLE, middle]


class _Rows:
    """Collects rows and hands them over as Arrow batches of a few megabytes."""

    def __init__(self, schema: pa.Schema):
        self._schema, self._rows, self._bytes = schema, [], 0

    def add(self, row: tuple, size: int = 0) -> Iterator[pa.RecordBatch]:
        self._rows.append(row)
        self._bytes += size + 100
        if self._bytes > 4 << 20:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self._rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self._rows), self._schema)]
            self._rows, self._bytes = [], 0
            yield pa.RecordBatch.from_arrays(columns, schema=self._schema)


_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _arrow(ddl: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in ddl.split(","))])


def rearranged_pieces(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of the new texts, each text's in order within one partition.

    ``percent`` of the texts are transformed; of those, ``suffix_first``
    percent have the form ``spm`` (suffix, prefix, middle), the others ``psm``.
    The rest are ``plain``, and so are empty and null texts and texts that hold
    a marker.  Each input row is a text of its own, told apart by ``row``;
    other columns of the input are not read.  A row without id is cut like one
    whose id is the empty text.  Returns the columns of ``PIECES``; every text
    has at least one piece, which can be empty.
    """
    schema = _arrow(PIECES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Rows(schema)
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
                own = row.as_py(), doc_id.as_py()
                *facts, parts = cut_text(own[1], (text.as_py() or "").encode(), seed, percent, suffix_first)
                place = 0
                for part in parts:
                    for at in range(0, len(part) or 1, PIECE_BYTES):
                        piece = part[at:at + PIECE_BYTES]
                        yield from out.add((*own, *facts, place, piece), len(piece))
                        place += 1
        yield from out.rest()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The new texts themselves: ``doc_id``, ``form`` and ``text`` of every input row.

    ``pieces`` come from :func:`rearranged_pieces`, in that order.
    """
    schema = _arrow("doc_id long, form string, text string")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, row, own, held = _Rows(schema), None, None, []
        for one in _streamed(batches):
            if one["row"] != row:
                if held:
                    yield from out.add((*own, (text := b"".join(held)).decode()), len(text))
                row, own, held = one["row"], (one["doc_id"], one["form"]), []
            held.append(one["piece"])
        if held:
            yield from out.add((*own, b"".join(held).decode()))
        yield from out.rest()

    return pieces.mapInArrow(join, "doc_id long, form string, text string")


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def text_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every new text and of the original that it restores to.

    ``pieces`` come from :func:`rearranged_pieces`, in that order.  The first
    pass over a partition digests the new texts piece by piece and reads each
    piece's original place off the markers; the second, after a sort by that
    place, digests the restored texts.  Returns one row per input row:
    ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    (null for ``plain``), ``output_sha256`` and ``restored_sha256``.
    """
    with_digest = f"{PIECES}, output_sha256 string"
    staged = _arrow(with_digest)
    final = f"{_OWN}, output_sha256 string, restored_sha256 string"
    results = _arrow(final)

    def read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, own, digest, place = _Rows(staged), None, None, 0

        def end():  # after all pieces of its text
            return out.add((*own, len(_PARTS) * _PART, None, digest.hexdigest()))

        for one in _streamed(batches):
            if own is None or one["row"] != own[0]:
                if own:
                    yield from end()
                own, digest, place = tuple(one[c] for c in _OWN_NAMES), hashlib.sha256(), 0
            piece = one["piece"]
            digest.update(piece)
            if one["form"] != "plain" and piece in _PARTS:
                place = _PARTS[piece] * _PART
            else:
                yield from out.add((own[0], *[None] * 5, place, piece, None), len(piece))
                place += 1
        if own:
            yield from end()
        yield from out.rest()

    def read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest = _Rows(results), hashlib.sha256()
        for one in _streamed(batches):
            if one["output_sha256"] is None:
                digest.update(one["piece"])
            else:
                yield from out.add((*[one[c] for c in _OWN_NAMES], one["output_sha256"], digest.hexdigest()))
                digest = hashlib.sha256()
        yield from out.rest()

    restored = pieces.mapInArrow(read_output, with_digest).sortWithinPartitions("row", "place")
    return restored.mapInArrow(read_restored, final).drop("row")
