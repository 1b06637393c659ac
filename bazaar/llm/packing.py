"""Pack token pieces into training sequences of one length with little padding.

``token_pieces`` encodes documents and cuts them to at most the sequence length.
``pack`` assigns every piece a sequence and an offset: a histogram of the lengths is
packed on the driver, which takes at most one count per length, and the resulting
patterns are joined back to the pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

import functools
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.columns import if_small, stored
from bazaar.llm.memory import releasing
from bazaar.llm.token_store import binary_rows
from bazaar.llm.tokens import KEPT_WORDS, encoder, with_end

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text", kept_words: int = KEPT_WORDS) -> DataFrame:
    """Each document's ids, ``end_id`` last, cut into pieces of at most ``capacity`` ids.

    A null text counts as empty and gives one piece with ``end_id`` alone.  ``kept_words`` is
    how many encoded words a worker may keep for the next documents; a job that goes on to
    other work in the same workers keeps few, as their memory is not free until then.
    """
    cut = functools.partial(_cut_pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity, kept_words=kept_words)
    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(cut, PIECE)


@releasing
def _cut_pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, kept_words: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for low in range(0, len(whole), 2048):
            batch = whole.slice(low, 2048)
            ids, sizes = with_end(*encoder(tokenizer).encode(batch.column(1)), end_id)
            encoder(tokenizer).forget(beyond=kept_words)
            n_pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), n_pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            columns = [batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]), binary_rows(ids, length)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as (how many sequences, lengths in each) for counts per length.

    Lengths are placed longest first, each into the shortest packs that have room, or
    into as few new packs as hold the rest if none has.  Packs alike are kept as one pattern with a count.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    rooms: list[int] = []
    done = []

    def keep(count: int, room: int, lengths: tuple[int, ...]) -> None:
        if not room:
            done.append((count, lengths))
            return
        if not packs[room]:
            heapq.heappush(rooms, -room)
        packs[room].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = -rooms[0] if rooms else 0
            if room < length:
                new = -(-left // (capacity // length))
                keep(new, capacity - length, (length,))
                left -= new
                continue
            count, lengths = packs[room].pop()
            if not packs[room]:
                heapq.heappop(rooms)
            if count > left:
                keep(count - left, room, lengths)
                count = left
            keep(count, room - length, (*lengths, length))
            left -= count
    return done + [pack for room in packs.values() for pack in room]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, ordered by length and rank."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; the columns given are kept.

    Pieces of a sequence follow each other from offset 0 without gaps.  A row whose length
    is null, under 1 or over ``capacity`` belongs to no sequence and gets nulls.  The pieces
    are written once to the shared folder, so that ranks are the same in every later task.
    """
    own = ("_task", "_rank", "_base", "sequence_id", "offset")
    pieces = pieces.drop(*own)
    with_rank = T.StructType([*pieces.schema.fields, T.StructField("_task", T.IntegerType()), T.StructField("_rank", T.LongType())])
    ranked = stored(pieces.mapInArrow(functools.partial(_rank, length=length), with_rank), "pieces")
    fits = ranked.where(F.col(length).between(1, capacity))
    counts = stored(fits.groupBy(F.col(length).cast("long").alias("_length"), "_task").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["_length"]: r["n"] for r in counts.groupBy("_length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_length", F.col("_task").alias("_from"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    based = ranked.join(if_small(bases), (F.col(length) == F.col("_length")) & (F.col("_task") == F.col("_from")), "left").drop("_length", "_from")
    place = functools.partial(_place, slots=_slots(shortest_pack_first(histogram, capacity)), length=length)
    placed = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return based.mapInArrow(place, placed)


@releasing
def _rank(batches: Iterator[pa.RecordBatch], length: str) -> Iterator[pa.RecordBatch]:
    """Adds the task and each row's rank among the task's rows of the same length."""
    task, seen = TaskContext.get().partitionId(), defaultdict(int)
    for batch in batches:
        lengths = batch.column(batch.schema.get_field_index(length)).fill_null(0).to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        base = np.array([seen[int(v)] for v in values], np.int64)
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths)) - np.repeat(first - base, counts)
        for value, count in zip(values, counts):
            seen[int(value)] += int(count)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(rank), task, np.int32)), pa.array(rank)], [*batch.schema.names, "_task", "_rank"])


@releasing
def _place(batches: Iterator[pa.RecordBatch], slots: np.ndarray, length: str) -> Iterator[pa.RecordBatch]:
    """Finds each row's slot by its length and rank."""
    by_rank = (slots[:, 0] << 44) + slots[:, 1]
    for batch in batches:
        base = batch.column(batch.schema.get_field_index("_base"))
        fits = base.is_valid().to_numpy(zero_copy_only=False)
        rank = base.fill_null(0).to_numpy() + batch.column(batch.schema.get_field_index("_rank")).to_numpy()
        lengths = batch.column(batch.schema.get_field_index(length)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        slot = np.where(fits, np.searchsorted(by_rank, (lengths << 44) + rank, side="right") - 1, 0)
        found = slots[slot] if len(slots) else np.zeros((len(slot), 4), np.int64)
        sequence, offset = found[:, 2] + rank - found[:, 1], found[:, 3]
        kept = [i for i, n in enumerate(batch.schema.names) if n not in ("_task", "_rank", "_base")]
        columns = [*(batch.column(i) for i in kept), pa.array(sequence, mask=~fits), pa.array(offset, mask=~fits)]
        yield pa.RecordBatch.from_arrays(columns, [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])
