"""Drop lines that many documents repeat, such as licences and navigation, from all but one.

Most lines occur once, and need not be moved to find that out.  Every task notes the lines of
its documents in two Bloom filters: lines seen once, and lines seen again.  The filters of all
tasks are merged; a line that two tasks have seen once each is then in both.  Only lines
that the second filter knows are shuffled, as a digest each, for exact counts of documents
and the choice of the document that keeps the line.

The filters take eight bits a line up to ``FILTER_BITS``.  Beyond it they let more lines
through to the exact counts, which changes the work but no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.bitmaps import pack, unpack
from bazaar.llm.columns import if_small, stored
from bazaar.llm.words import WHITE_SPACE

#: Most bits in a filter: 64 MB for each of the two.
FILTER_BITS = 1 << 29
#: Filters are merged in parts of this many bits.
PART_BITS = 1 << 16

#: Documents with dropped lines up to which their lists are sent to all tasks.
SMALL_LISTS = 200_000


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 16-byte digest of each line's key, or None for keys of under ``min_chars`` characters.

    A key is the line without white space at its ends and with A-Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in (text or "").encode().lower().split(b"\n"):
        key = line.strip(WHITE_SPACE)
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        keys.append(hashlib.blake2b(key, digest_size=16).digest() if long else None)
    return keys


class LineFilter:
    """Two Bloom filters with two bits a line: lines seen once, and lines seen again."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def places(self, digests: np.ndarray) -> np.ndarray:
        """The two bits of each digest, one row a digest."""
        return (digests & np.uint64(self.bits - 1)).astype(np.int64)

    def add(self, digests: np.ndarray) -> None:
        """Notes digests, an array with two numbers a row, each document's own only once."""
        distinct, seen = np.unique(digests, axis=0, return_counts=True)
        places = self.places(distinct)
        _set(self.again, places[(seen > 1) | _has(self.once, places)])
        _set(self.once, places)


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)


def _set(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places.ravel() >> 3, np.uint8(1) << (places.ravel() & 7).astype(np.uint8))


def _document_keys(texts: pa.Array, min_chars: int) -> tuple[list[bytes], np.ndarray]:
    """The distinct long keys of each text, one after another, and how many each text has."""
    own = [{k for k in line_keys(text.as_py(), min_chars) if k} for text in texts]
    return [k for keys in own for k in keys], np.fromiter(map(len, own), np.int64, len(own))


def _parts(bits: np.ndarray) -> dict[int, bytes]:
    """The parts of a filter in which bits are set, compressed."""
    filled = np.flatnonzero(bits)
    at, bit = np.nonzero(np.unpackbits(bits[filled], bitorder="little").reshape(-1, 8))
    places = filled[at] * 8 + bit
    part, starts = np.unique(places // PART_BITS, return_index=True)
    return dict(zip(part.tolist(), pack(places % PART_BITS, starts, PART_BITS)))


def _note_lines(bits: int, min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        noted = LineFilter(bits)
        for batch in batches:
            keys, _ = _document_keys(batch["text"], min_chars)
            noted.add(np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2))
        once, again = _parts(noted.once), _parts(noted.again)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(once), pa.int32()), "once": pa.array(list(once.values()), pa.binary()), "again": pa.array([again.get(p, b"") for p in once], pa.binary())})

    return run


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the filters of all tasks, given by part: bits seen again, or once by two tasks."""
    merged: tuple[int, np.ndarray, np.ndarray] | None = None

    def result() -> pa.RecordBatch:
        places = np.flatnonzero(merged[2])
        found = pack(places, np.zeros(1, np.int64), PART_BITS) if len(places) else [b""]
        return pa.RecordBatch.from_pydict({"part": pa.array([merged[0]], pa.int32()), "again": pa.array(found, pa.binary())})

    for batch in batches:
        for part, once, again in zip(*(batch[c].to_pylist() for c in ("part", "once", "again"))):
            if merged is None or merged[0] != part:
                if merged:
                    yield result()
                merged = part, np.zeros(PART_BITS, bool), np.zeros(PART_BITS, bool)
            places = unpack(once, PART_BITS)
            merged[2][places[merged[1][places]]] = True
            merged[2][unpack(again, PART_BITS)] = True
            merged[1][places] = True
    if merged:
        yield result()


def repeated_filter(docs: DataFrame, min_chars: int) -> LineFilter:
    """A filter whose ``again`` bits know every long line that two or more rows of ``docs`` hold."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(FILTER_BITS, max(PART_BITS, 1 << (chars * 8 // max(min_chars, 1)).bit_length()))
    noted = docs.select("text").mapInArrow(_note_lines(bits, min_chars), "part int, once binary, again binary")
    merged = noted.repartition("part").sortWithinPartitions("part").mapInArrow(_merge_parts, "part int, again binary")
    found = LineFilter(bits)
    for part, again in merged.collect():
        places = unpack(bytes(again), PART_BITS).astype(np.int64) + part * PART_BITS
        _set(found.again, places)
    found.once = found.once[:0]
    return found


def _suspects(known, min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = _document_keys(batch["text"], min_chars)
            places = known.value.places(np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2))
            hit = np.flatnonzero(_has(known.value.again, places))
            row = np.repeat(np.arange(len(counts)), counts)[hit]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(row)), "key": pa.array([keys[i] for i in hit], pa.binary())})

    return run


def _drop_lines(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch["text"], batch["dropped"]):
                text, gone = text.as_py(), set(dropped.as_py() or ())
                lines = (text or "").split("\n")
                kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in gone] if gone else lines
                texts.append("\n".join(kept) if gone else text)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *new], names=["doc_id", "text", "n_lines", "n_dropped"])

    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Removes long lines that ``min_documents`` (two or more) documents hold from all but the last.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Lines are compared by
    their keys (see ``line_keys``).  Of the documents that hold a line, the one with the
    largest id keeps it, as often as it has it.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped``.  A null
    text stays null and counts as one empty line.  Rows that share an id are one document.
    Rows without an id keep all lines and don't count as documents.  No rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    known = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, min_chars))
    suspects = docs.where("doc_id IS NOT NULL").mapInArrow(_suspects(known, min_chars), f"doc_id {kind}, key binary")
    suspects = stored(suspects, "suspected-lines")
    counts = suspects.groupBy("key").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
    repeated = stored(counts.where(F.col("documents") >= min_documents).select("key", "keeper"), "repeated-lines")
    lost = suspects.join(if_small(repeated), "key").where("doc_id <> keeper")
    lost = stored(lost.groupBy("doc_id").agg(F.collect_set("key").alias("dropped")), "dropped-lines")
    return docs.join(if_small(lost, SMALL_LISTS), "doc_id", "left").mapInArrow(_drop_lines(min_chars), f"doc_id {kind}, text string, n_lines long, n_dropped long")
