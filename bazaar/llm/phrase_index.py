"""Find benchmark passages in documents with a positional inverted index.

Documents are indexed in blocks.  A block lists, for each benchmark word, all positions
at which it stands in the block's documents.  A phrase is looked up from its rarest word:
the positions of that word, shifted to where the phrase would start, are intersected with
the shifted lists of its other words, the next rarest first.  Lists may also be matched
within a few words of the exact place, which finds passages that were slightly changed.

A null text or one without words has no matches.  Benchmark items with a null id, a null
text or no word are left out, and repeated items count once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.memory import releasing
from bazaar.llm.words import WordCutter, plain_strings, slices
from bazaar.session import fresh_folder

#: Benchmark items looked up in one pass over the documents.
ITEMS_PER_PASS = 50_000
#: Bytes of text in one block of the index.
BLOCK_BYTES = 1 << 23

BLOCK = "doc_id array<long>, n_words array<long>, terms binary, ends binary, positions binary"
MATCH = "doc_id long, item_id string, first long, last long"


def _cutter() -> WordCutter:
    """Words of letters, digits and characters beyond ASCII, in lower case."""
    return WordCutter.separated_by(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def build_index(docs: DataFrame, words: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of documents with the positions of every given word in them."""
    index = functools.partial(_index_blocks, words=pa.array(words, pa.string()))
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(index, BLOCK)


@releasing
def _index_blocks(batches: Iterator[pa.RecordBatch], words: pa.Array) -> Iterator[pa.RecordBatch]:
    cutter = _cutter()
    for batch in batches:
        texts, low = plain_strings(batch.column(1)), 0
        for part in slices(texts, BLOCK_BYTES):
            found, n_words = cutter.cut(part)
            term = pc.index_in(found, value_set=words).fill_null(-1).to_numpy()
            # one free position after each document keeps phrases from running into the next
            position = np.arange(len(term), dtype=np.int32) + np.repeat(np.arange(len(part), dtype=np.int32), n_words)
            known = np.flatnonzero(term >= 0)
            known = known[np.argsort(term[known], kind="stable")]
            terms, counts = np.unique(term[known], return_counts=True)
            values = [terms.astype(np.int32), np.cumsum(counts).astype(np.int32), position[known]]
            lists = [pa.array([batch.column(0).slice(low, len(part))], pa.list_(pa.int64())), pa.array([n_words], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*lists, *(pa.array([v.tobytes()], pa.binary()) for v in values)], ["doc_id", "n_words", "terms", "ends", "positions"])
            low += len(part)


class Phrases:
    """The phrases of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = pa.array([t for _, t in items], pa.string())
        found, n_words = _cutter().cut(texts)
        coded = found.dictionary_encode()
        self.words = coded.dictionary.to_pylist()
        self.items = [i for i, _ in items]
        codes, first = coded.indices.to_numpy(), 0
        rows, owners = [], []
        for owner, n in enumerate(n_words):
            own = codes[first : first + n]
            first += n
            for start in range(max(0, n - window) + 1 if n else 0):
                rows.append(np.pad(own[start : start + window], (0, max(0, window - n)), constant_values=-1))
                owners.append(owner)
        self.terms = np.array(rows, np.int32).reshape(-1, window)
        self.owners = np.array(owners, np.int32)


def find_phrases(index: DataFrame, phrases: Phrases, slack: int = 0) -> DataFrame:
    """Runs of matched words: document, item, and the first and last word's number from 0.

    With ``slack`` 0 all words of a phrase must follow each other; otherwise each may stand
    up to that many words from its exact place.
    """
    return index.select("doc_id", "n_words", "terms", "ends", "positions").mapInArrow(functools.partial(_match_blocks, phrases=phrases, slack=slack), MATCH)


@releasing
def _match_blocks(batches: Iterator[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            doc, n_words = (batch.column(i)[row].values for i in (0, 1))
            terms, ends, positions = (np.frombuffer(batch.column(i)[row].as_py(), np.int32) for i in (2, 3, 4))
            size = np.zeros(len(phrases.words) + 1, np.int64)
            size[terms] = np.diff(ends, prepend=0)
            phrase, start = _starts(phrases.terms, size, positions, slack)
            firsts = np.cumsum(n_words.to_numpy() + 1) - n_words.to_numpy() - 1
            length = (phrases.terms >= 0).sum(1)[phrase]
            yield _runs(doc, firsts, phrases, phrases.owners[phrase], start, start + length - 1)


def _starts(phrases: np.ndarray, size: np.ndarray, positions: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases start: intersects shifted position lists from the rarest word on."""
    first = np.cumsum(size) - size
    listed = np.repeat(np.arange(len(size), dtype=np.int64), size) << 32 | positions
    counts = np.where(phrases >= 0, size[phrases], np.iinfo(np.int64).max)
    alive = np.flatnonzero(counts.min(1) > 0) if len(phrases) else np.zeros(0, np.int64)
    order = np.argsort(counts[alive], axis=1, kind="stable")
    rarest = phrases[alive, order[:, 0]]
    n = size[rarest]
    row = np.repeat(np.arange(len(alive)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[rarest], n)
    start = positions[at].astype(np.int64) - order[row, 0]
    for step in range(1, phrases.shape[1]):
        shift = order[row, step]
        term = phrases[alive[row], shift].astype(np.int64)
        wanted = np.maximum(start + shift - slack, 0)
        near = np.searchsorted(listed, term << 32 | wanted)
        there = near < len(listed)
        there[there] = listed[near[there]] <= (term << 32 | np.maximum(start + shift + slack, 0))[there]
        there = (term < 0) | there & (start + shift + slack >= 0)
        row, start = row[there], start[there]
    return alive[row], start


def _runs(doc: pa.Array, firsts: np.ndarray, phrases: Phrases, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Joins overlapping matches of one item into runs of words within their document."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > end[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner))[: len(first)] - 1
    at = np.searchsorted(firsts, np.maximum(start[first], 0), side="right") - 1
    columns = [doc.take(pa.array(at)), pa.array([phrases.items[i] for i in owner[first]], pa.string()), pa.array(start[first] - firsts[at]), pa.array(end[last] - firsts[at])]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first", "last"])


def item_blocks(items: DataFrame, size: int = ITEMS_PER_PASS) -> Iterator[list[tuple[str, str]]]:
    """The distinct (id, text) rows of a benchmark in blocks of bounded size."""
    block: list[tuple[str, str]] = []
    for row in items.toDF("item_id", "text").selectExpr("CAST(item_id AS string)", "text").dropna().distinct().toLocalIterator():
        block.append(tuple(row))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` and the sorted ``items`` it repeats.

    ``docs`` and ``items`` have an id and a text column.  A word is hit if it lies in an
    occurrence of ``window`` consecutive words of an item, or of the whole item if shorter.
    Documents that share an id are counted together.
    """
    spark, matches, index = docs.sparkSession, None, None
    docs = docs.toDF("doc_id", "text")
    for block in item_blocks(items):
        phrases = Phrases(block, window)
        folder = fresh_folder(spark, "postings")
        build_index(docs, phrases.words).write.parquet(folder)
        index = spark.read.parquet(folder)
        found = find_phrases(index, phrases, slack)
        matches = found if matches is None else matches.unionByName(found)
    if index is None:
        index = build_index(docs, [])
        matches = find_phrases(index, Phrases([], window))
    counted = index.select(F.explode(F.arrays_zip("doc_id", "n_words")).alias("d")).select("d.*").groupBy("doc_id").agg(F.sum("n_words").alias("n_words"))
    hits = matches.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"), F.sort_array(F.collect_set("item_id")).alias("items"))
    hits = hits.select("doc_id", "items", _covered("runs").alias("n_hit"))
    joined = counted.join(hits, "doc_id", "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _covered(runs: str) -> Column:
    """How many words lie in any of the sorted runs."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    grow = lambda a, r: F.struct((a["n"] + F.greatest(r["last"] - F.greatest(r["first"] - 1, a["last"]), F.lit(0))).alias("n"), F.greatest(a["last"], r["last"]).alias("last"))
    return F.aggregate(F.col(runs), start, grow, lambda a: a["n"])
