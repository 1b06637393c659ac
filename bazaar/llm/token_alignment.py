"""Align the tokens of two tokenizers over the same texts, and count which ids meet.

Both tokenizers cut a text into pieces of bytes.  Two tokens are linked when their bytes
overlap; where both end at the same byte, a group ends.  An inverted index holds, for every
pair of linked ids, the documents in which the pair occurs: a compressed bitmap for each block
of documents, and further bitmaps, the planes, with the binary digits of how often it occurs
beyond once.  Blocks don't overlap, so set bits counted over all bitmaps give a pair's
documents and links.  The pairs' scores then return to the documents through the same bitmaps.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.bitmaps import pack, unpack
from bazaar.llm.columns import stored
from bazaar.llm.words import plain_strings, slices

#: Documents in a block, and links after which a block ends early.
BLOCK, BLOCK_LINKS = 4096, 4_000_000
#: Most documents that are encoded together.
SLICE = 1024

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Between words that are aligned on their own.
WORD_ENDS = re.compile(r"(?<=\S) (?=[^\W_])")
#: Characters of new words that are encoded as one text.
RUN_CHARS = 1 << 14
#: Length of the groups of known words beyond which they are forgotten.
KEPT_CHARS = 1 << 25

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: Columns of aligned rows, besides ``doc_id``.
TYPES = dict.fromkeys((*COUNTS, "block", "place", "n", "plane", "a", "b"), pa.int64()) | {"groups": pa.string(), "documents": pa.binary()}


class BytePairs:
    """A byte-level tokenizer, read from a file of ranks; it sees a space before each text."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.pieces[rank] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class SentencePieces:
    """A sentence piece tokenizer, which adds a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        whole = lambda i: self.model.id_to_piece(i).replace("▁", " ").encode()
        self.pieces = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else whole(i) for i in ids]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _runs(words: list[str]) -> list[list[str]]:
    """The words in runs that can be encoded as one text; other words stand alone."""
    apart = [[word] for word in words if not (word[:1].isalnum() and not word[-1].isspace())]
    fit = [word for word in words if word[:1].isalnum() and not word[-1].isspace()]
    ends = np.cumsum([len(word) for word in fit]) // RUN_CHARS
    return apart + [fit[i:j] for i, j in itertools.pairwise([0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(fit)]) if i < j]


class Aligner:
    """Aligns texts under a byte-level tokenizer (a) and a sentence piece tokenizer (b).

    Both always end a token before a single space that a letter or digit follows, so a text's
    alignment is that of its words one after another.  Each distinct word is aligned once and
    kept for later texts.
    """

    def __init__(self, a_path: str, b_path: str):
        self.sides = BytePairs(a_path), SentencePieces(b_path)
        self.lengths = [np.fromiter(map(len, side.pieces), np.int64) for side in self.sides]
        self.base = len(self.sides[1].pieces)
        self.names = [f"{i}{mark}" for side, marks in zip(self.sides, (",|", ",;")) for i in range(len(side.pieces)) for mark in marks]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.chars = 0
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """Counts and groups of each text, then the text and the id pair of every link."""
        words = [WORD_ENDS.split(text) for text in texts]
        self._learn({word for own in words for word in own})
        number = np.fromiter((self.known[word] for own in words for word in own), np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(own) for own in words])])
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        lost = np.zeros(len(texts), bool)
        lost[text_of[self.counts[number, 0] == 0]] = True
        counts = np.add.reduceat(self.counts[number], bounds[:-1]) * ~lost[:, None]
        groups = ["" if gone else ";".join(map(self.groups.__getitem__, number[i:j].tolist())) for gone, i, j in zip(lost, bounds, bounds[1:])]
        number, text_of = number[~lost[text_of]], text_of[~lost[text_of]]
        links = self.counts[number, -1]
        start = (np.cumsum(self.counts[:, -1]) - self.counts[:, -1])[number]
        pairs = self.pairs[np.repeat(start - np.cumsum(links) + links, links) + np.arange(links.sum())]
        return dict(zip(COUNTS, counts.T)) | {"groups": groups}, np.repeat(text_of, links), pairs

    def _learn(self, words: set[str]) -> None:
        """Aligns the words that aren't known yet; makes room first if too much is kept."""
        if self.chars > KEPT_CHARS:
            self._forget()
        new = [word for word in words if word not in self.known]
        if new:
            new, counts, groups, pairs = self._align_words(new)
            self.known |= zip(new, range(len(self.known), len(self.known) + len(new)))
            self.groups += groups
            self.chars += sum(map(len, groups))
            self.counts, self.pairs = np.concatenate([self.counts, counts]), np.concatenate([self.pairs, pairs])

    def _align_words(self, words: list[str]) -> tuple[list[str], np.ndarray, list[str], np.ndarray]:
        """The words in a new order, counts and groups of each, and the id pairs of all links."""
        runs, coded = zip(*self._encode(_runs(words)))
        words = [word for run in runs for word in run]
        ids = [np.fromiter(itertools.chain.from_iterable(side), np.int64) for side in zip(*coded)]
        ends = [np.cumsum(length[own]) for length, own in zip(self.lengths, ids)]
        shared, every = np.intersect1d(*ends, assume_unique=True), np.union1d(*ends)
        a, b = (np.searchsorted(end, every) for end in ends)
        size = [len(word.encode()) + 1 if a_ids else 0 for run, (a_ids, _) in zip(runs, coded) for word in run]
        word_end = np.cumsum(size)
        counts = np.stack([np.bincount(np.searchsorted(word_end, at), minlength=len(words)) for at in (*ends, shared, every)], axis=1)
        return words, counts, self._groups(ids, ends, shared, counts[:, 0] + counts[:, 1]), ids[0][a] * self.base + ids[1][b]

    def _encode(self, runs: list[list[str]]) -> Iterator[tuple[list[str], tuple[list[int], list[int]]]]:
        """Both sides' ids of each run of words; none for a word whose bytes a side doesn't give back."""
        texts = [" ".join(run) for run in runs]
        for run, text, *ids in zip(runs, texts, *(side.encode(texts) for side in self.sides)):
            whole = b" " + text.encode()
            if text and all(b"".join(map(side.pieces.__getitem__, own)) == whole for side, own in zip(self.sides, ids)):
                yield run, tuple(ids)
            elif len(run) > 1:
                yield from self._encode([[word] for word in run])
            else:
                yield run, ([], [])

    def _groups(self, ids: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Each word's groups, as ``a1,a2|b1;a3|b2,b3``."""
        names, order = [], []
        for side, (own, end) in enumerate(zip(ids, ends)):
            group = np.searchsorted(shared, end)
            names.append(2 * (own + side * len(self.sides[0].pieces)) + (shared[group] == end))
            order.append(2 * group + side)
        names = np.concatenate(names)[np.argsort(np.concatenate(order), kind="stable")].tolist()
        bounds = np.concatenate([[0], np.cumsum(sizes)]).tolist()
        return ["".join(map(self.names.__getitem__, names[i:j]))[:-1] for i, j in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


class _Block:
    """The links of one block of documents, from which its bitmaps are made."""

    def __init__(self, number: int):
        self.number, self.documents, self.links = number, 0, 0
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, documents: int, place: np.ndarray, pair: np.ndarray) -> None:
        keys, counts = np.unique(pair * BLOCK + place + self.documents, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.documents += documents
        self.links += len(keys)

    def bitmaps(self, base: int) -> Iterator[dict[str, pa.Array]]:
        """Plane 0: the documents of each pair; plane p: those with bit p - 1 in their further links."""
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        keys, further = keys[order], counts[order] - 1
        for plane in range(int(further.max(initial=0)).bit_length() + 1):
            own = keys[(further >> plane - 1) & 1 > 0] if plane else keys
            pair, starts, sizes = np.unique(own // BLOCK, return_index=True, return_counts=True)
            bitmaps = pa.array(pack(own % BLOCK, starts, BLOCK), pa.binary())
            same = np.full(len(pair), self.number), np.full(len(pair), plane)
            yield dict(zip(("a", "b", "n", "block", "plane", "documents"), (*map(pa.array, (pair // base, pair % base, sizes, *same)), bitmaps)))


def _align_batches(a_path: str, b_path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(a_path, b_path)
    number = TaskContext.get().partitionId() << 32
    block = _Block(number)

    def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(columns["block"])
        kinds = {"doc_id": kind, **TYPES}
        return pa.RecordBatch.from_pydict({c: columns[c].cast(t) if c in columns else pa.nulls(size, t) for c, t in kinds.items()})

    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for first in range(0, batch.num_rows, SLICE):
            ids, done = batch["doc_id"].slice(first, SLICE), 0
            for texts in slices(plain_strings(batch["text"].slice(first, SLICE))):
                if block.documents + len(texts) > BLOCK or block.links > BLOCK_LINKS:
                    yield from map(rows, block.bitmaps(aligner.base))
                    number += 1
                    block = _Block(number)
                found, place, pair = aligner.align(texts.to_pylist())
                places = pa.array(np.arange(len(texts)) + block.documents)
                at = {"doc_id": ids.slice(done, len(texts)), "block": pa.array(np.full(len(texts), number)), "place": places}
                yield rows(at | {name: pa.array(values) for name, values in found.items()})
                block.add(len(texts), place, pair)
                done += len(texts)
    if block.documents:
        yield from map(rows, block.bitmaps(aligner.base))


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Aligns each text of ``docs`` (``doc_id``, ``text``) under two tokenizer files.

    Gives two kinds of rows.  One for each document: ``doc_id``, the tokens of both sides
    (``n_a``, ``n_b``), ``n_groups``, ``n_links``, the ``groups`` as text (``1,2|3;4|5,6``:
    ids of side a, a bar, ids of side b), and its ``block`` and ``place``.  And one for each
    bitmap: the ids ``a`` and ``b``, ``block``, ``plane``, ``documents`` and their number ``n``.

    A text that is null or empty, or that either tokenizer doesn't give back byte for byte,
    has no tokens.  Each row is a document of its own, also where ids are null or repeat.
    ``score_documents`` needs the rows whole; columns may be added and ``groups`` replaced.
    """
    docs = docs.select("doc_id", "text")
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    columns = ", ".join(f"{column} {names[kind]}" for column, kind in TYPES.items())
    return docs.mapInArrow(functools.partial(_align_batches, a_path, b_path), f"doc_id {dict(docs.dtypes)['doc_id']}, {columns}")


def _weight() -> Column:
    """How many links each document of a bitmap stands for."""
    return F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))


def pair_scores(aligned: DataFrame) -> DataFrame:
    """For each pair of ids that are linked anywhere: its ``documents`` and its ``links``."""
    of_plane_0 = F.when(F.col("plane") == 0, F.col("n")).otherwise(0)
    return aligned.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum(of_plane_0).alias("documents"), F.sum(F.col("n") * _weight()).alias("links"))


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the pairs' scores in each document of a block; rows come sorted by block."""
    block, sums = None, np.zeros((2, BLOCK), np.int64)

    def result() -> pa.RecordBatch:
        place = np.flatnonzero(sums.any(axis=0))
        columns = np.full(len(place), block), place, *sums[:, place]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["block", "place", "n_best", "count_sum"])

    for batch in batches:
        blocks = batch["block"].to_numpy()
        places = [unpack(bitmap, BLOCK) for bitmap in batch["documents"].to_pylist()]
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for first, end in zip(starts, np.append(starts[1:], len(blocks))):
            if block != blocks[first]:
                if block is not None:
                    yield result()
                block, sums = blocks[first], np.zeros((2, BLOCK), np.int64)
            sizes = np.fromiter(map(len, places[first:end]), np.int64, end - first)
            at = np.concatenate(places[first:end]).astype(np.int64)
            for own, score in zip(sums, ("best", "links")):
                np.add.at(own, at, np.repeat(batch[score].to_numpy()[first:end], sizes))
    if block is not None:
        yield result()


def score_documents(aligned: DataFrame) -> DataFrame:
    """The documents of ``align_tokens`` with the scores of their links.

    A pair's count is the number of its links in all documents.  ``count_sum`` adds up the
    counts of a document's links; ``n_best`` is how many of them have the highest count that
    their id of side b reaches with any id of side a, ties included.  ``aligned`` is written
    once.  No rows give no rows.
    """
    aligned = stored(aligned, "aligned-tokens")
    pairs = pair_scores(aligned)
    best = F.col("links") == F.max("links").over(Window.partitionBy("b"))
    pairs = pairs.select("a", "b", "links", best.cast("long").alias("best"))
    postings = aligned.where("a IS NOT NULL").select("a", "b", "block", "documents", _weight().alias("weight")).join(pairs, ["a", "b"])
    scores = postings.select("block", "documents", *((F.col(c) * F.col("weight")).alias(c) for c in ("best", "links")))
    returned = scores.repartition("block").sortWithinPartitions("block").mapInArrow(_return_scores, "block long, place long, n_best long, count_sum long")
    rows = aligned.where("a IS NULL").drop("a", "b", "n", "plane", "documents")
    return rows.join(returned, ["block", "place"], "left").drop("block", "place").fillna(0, ["n_best", "count_sum"])
