"""Link documents whose sets of word n-grams are nearly equal, and group the linked ones.

Only sets that share one of their rarest n-grams can be similar enough, so each set is
listed under a short prefix of its rarest n-grams.  Relations between sets then skip most
comparisons:

* Within a list, a set's size and the n-gram's position in it bound the overlap it can
  have with another.  Lists are split into blocks by size, and blocks and positions that
  can't reach the threshold are skipped.
* How many n-grams two prefixes have in common bounds the overlap of the whole sets.
* Each set has a few parity bits.  An n-gram that only one of two sets has flips one bit, so
  the number of bits that differ is never more than the difference of the sets.
* Every set is first compared with the leaders of its lists that it may be like.  Sets that
  this links into one group need no more comparison, and the difference of two sets from their common
  leader bounds the difference between them.  Only what these answers leave open is compared.

Equal sets are compared once.  The links are exact: no list, group or pair is cut short.

A null text or one without words has an empty set and is linked with nothing.  A text of
fewer words than an n-gram has one n-gram of all its words.  Ids are integers; rows that
share an id count as one document if their texts are equal and are otherwise undefined.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.columns import if_small, stored
from bazaar.llm.memory import releasing
from bazaar.llm.token_store import _mixed
from bazaar.llm.words import WHITE_SPACE, WordCutter, plain_strings, slices

#: Counters of the frequency table by which n-grams are ordered, and the parts it is summed in.
#: With fewer counters lists hold more frequent n-grams and grow longer; results stay the same.
COUNTERS, PARTS = 1 << 22, 64

ENTRY = "doc_id long, n_shingles long, digest binary, parity_0 long, parity_1 long, prefix array<long>"
PARITIES = ("parity_0", "parity_1")


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's n-grams."""
    cutter = WordCutter.separated_by(WHITE_SPACE, lower=True)
    for part in slices(texts, 1 << 22):
        words, n_words = cutter.cut(part)
        coded = words.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False)
        of_word = pd.util.hash_array(names, categorize=False)[coded.indices.to_numpy()] if len(names) else np.zeros(0, np.uint64)
        joined = of_word
        for step in range(1, width):
            joined = _mixed(joined[: len(of_word) - step], step) + of_word[step:]
        last = 0
        for n in n_words:
            first, last = last, last + int(n)
            if n >= width:
                yield np.unique(joined[first : last - width + 1])
            elif n:
                yield np.array([int.from_bytes(hashlib.blake2b(of_word[first:last].tobytes(), digest_size=8).digest())], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return plain_strings(batch.column(1))


@releasing
def _count_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Counts of one partition, as a byte each: beyond 255 an n-gram is frequent in any case."""
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in batches:
        for shingles in _shingle_sets(_texts(batch), width):
            np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
    parts = np.split(np.minimum(counts, 255).astype(np.uint8), PARTS)
    yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([c.tobytes() for c in parts])], ["part", "counts"])


def _add_counts(rows: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // PARTS, np.uint32)
    for counts in rows["counts"]:
        total += np.frombuffer(counts.as_buffer(), np.uint8)
    return pa.table({"part": rows["part"][:1], "counts": [total.tobytes()]})


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """A frequency table of fixed size over the n-grams of all documents."""
    schema = "part int, counts binary"
    rows = docs.mapInArrow(functools.partial(_count_shingles, width=width), schema).groupBy("part").applyInArrow(_add_counts, schema)
    found = {r["part"]: np.frombuffer(r["counts"], np.uint32) for r in rows.collect()}
    return np.concatenate([found[p] for p in range(PARTS)]) if found else np.zeros(COUNTERS, np.uint32)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """128 bits: whether the n-grams of each value of their first seven bits are odd in number."""
    counts = np.bincount((shingles >> np.uint64(57)).astype(np.int64), minlength=128)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


@releasing
def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, digest, parity bits and rarest n-grams of each document's set."""
    for batch in batches:
        sizes, digests, parities, prefixes = [], [], [], []
        for shingles in _shingle_sets(_texts(batch), width):
            n = len(shingles)
            rare_first = np.argsort(counts[(shingles % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
            sizes.append(n)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            parities.append(_parities(shingles))
            prefixes.append(shingles[rare_first[: n - -(-n * percent // 100) + 1 if n else 0]].view(np.int64))
        bits = np.array(parities, np.int64).reshape(-1, 2)
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bits[:, 0]), pa.array(bits[:, 1]), pa.array(prefixes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", *PARITIES, "prefix"])


@releasing
def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in _shingle_sets(_texts(batch), width)], pa.binary())], ["id", "shingles"])


@releasing
def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams of two sets are in only one of them."""
    for batch in batches:
        apart = []
        for a, b in zip(batch.column(2), batch.column(3)):
            both = np.concatenate([np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)])
            both.sort(kind="stable")
            apart.append(len(both) - 2 * int((both[1:] == both[:-1]).sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(apart, pa.int64())], ["a", "b", "apart"])


def _compare(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``pairs`` of ids ``a`` and ``b`` with the size of their sets' symmetric difference."""
    pairs = stored(pairs, "set-pairs")
    wanted = if_small(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "set-ids"))
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(functools.partial(_sets, width=width), "id long, shingles binary"), "shingle-sets")
    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    apart = joined.select("a", "b", "set_a", "set_b").mapInArrow(_differences, "a long, b long, apart long")
    return stored(apart.groupBy("a", "b").agg(F.min("apart").alias("apart")), "set-differences")


def _most_apart(size_a: Column, size_b: Column, percent: int) -> Column:
    """The largest symmetric difference of sets of these sizes that are similar enough."""
    return F.floor((100 - percent) * (size_a + size_b) / (100 + percent))


def _may_link(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets whose prefixes have ``common`` n-grams in common can be similar enough.

    Of the set whose prefix ends first, only the n-grams after its prefix can add to these.
    """
    after = F.ceil(F.greatest(size_a, size_b) * percent / 100) - 1
    return size_a + size_b - 2 * F.least(common + after, size_a, size_b) <= _most_apart(size_a, size_b, percent)


def _agreeing(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose prefixes have enough n-grams in common."""
    pairs = stored(pairs, "open-pairs")
    wanted = if_small(stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "set-ids"))
    prefixes = stored(prefixes.join(wanted, "id", "left_semi"), "open-prefixes")
    both = pairs.join(prefixes.toDF("a", "size_a", "prefix_a"), "a").join(prefixes.toDF("b", "size_b", "prefix_b"), "b")
    common = F.size(F.array_intersect("prefix_a", "prefix_b"))
    return both.where(_may_link(common, F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable over links, for all linked ids.

    ``links`` has the integer columns ``a`` and ``b``.  Every round ties each id's larger
    neighbours, then its smaller ones, to the smallest, until nothing changes.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = stored(small.where("u <> v").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum("u"), F.sum("v"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.toDF("id", "component")
        before = now


def link_groups(docs: DataFrame, width: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if the intersection of their sets of ``width``-word n-grams
    is at least ``percent`` hundredths of the union.  ``component_id`` is the smallest id
    that a document reaches over links, itself included.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    describe = functools.partial(_describe, width=width, percent=percent, counts=shingle_counts(docs, width))
    entries = stored(docs.mapInArrow(describe, ENTRY), "shingle-prefixes")
    filled = entries.where("n_shingles > 0")
    groups = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), *(F.first(p).alias(p) for p in PARITIES)), "distinct-sets")
    sizes = groups.select("id", "size")
    copies = filled.select("digest", "doc_id").join(groups, "digest").where("doc_id <> id").select("doc_id").distinct()
    first = filled.join(if_small(stored(copies, "set-copies")), "doc_id", "left_anti")
    listed = first.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("at", "shingle"))

    leaders = listed.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1").drop("n")
    shared = stored(listed.join(leaders, "shingle"), "shingle-lists")
    led = shared.where("id <> lead").groupBy("lead", "id", "size").agg(F.count("*").alias("common"))
    led = led.join(sizes.toDF("lead", "lead_size"), "lead").where(_may_link(F.col("common"), F.col("size"), F.col("lead_size"), percent))
    told = _compare(led.select(F.col("lead").alias("a"), F.col("id").alias("b")), docs, width)

    def linked(compared: DataFrame) -> DataFrame:
        sized = compared.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
        return sized.where(F.col("apart") <= _most_apart(F.col("size_a"), F.col("size_b"), percent)).select("a", "b")

    links = stored(linked(told), "set-links")
    open_pairs = _open_pairs(shared, told, components(links), groups.select("id", *PARITIES), percent)
    prefixes = first.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "prefix")
    links = links.union(linked(_compare(_agreeing(open_pairs, prefixes, percent), docs, width)))
    copies = entries.join(groups.select("digest", "id"), "digest", "left")
    grouped = copies.join(components(links), "id", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))


def _open_pairs(shared: DataFrame, told: DataFrame, groups: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list that may be similar and that the leaders' answers don't decide.

    Of two sets in different groups at least one is outside the list's largest group, so
    that group's own pairs are never formed.  A pair that also shares the listed n-gram before
    this one has met there, so it is formed once for each run of n-grams that it shares.
    """
    block = F.floor(F.log("size") / F.log(F.lit(100 / percent))).cast("int")
    known = shared.join(parities, "id").withColumn("before", F.lag("shingle").over(Window.partitionBy("id").orderBy("at")))
    known = known.join(groups, "id", "left").join(told.select(F.col("a").alias("lead"), F.col("b").alias("id"), "apart"), ["lead", "id"], "left")
    apart = F.when(F.col("id") == F.col("lead"), 0).otherwise(F.col("apart"))
    known = known.select("shingle", "before", "id", "size", "at", apart.alias("apart"), *PARITIES, F.coalesce("component", "id").alias("grp"), block.alias("block"))
    known = stored(known, "shingle-lists")
    largest = known.groupBy("shingle", "grp").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.count("*").alias("grps"), F.max(F.struct("n", "grp"))["grp"].alias("main"))
    mixed = known.join(largest.where("grps > 1"), "shingle")
    outside = mixed.where("grp <> main").select("shingle", *(F.col(c).alias(f"o_{c}") for c in ("before", "id", "size", "at", "apart", *PARITIES, "grp")), F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).alias("block"))
    pairs = mixed.join(outside, ["shingle", "block"]).where("grp <> o_grp AND coalesce(before <> o_before, true)")
    total, most = F.col("size") + F.col("o_size"), _most_apart(F.col("size"), F.col("o_size"), percent)
    shared_at_most = F.least("at", "o_at") + F.least(F.col("size") - F.col("at"), F.col("o_size") - F.col("o_at"))
    decided = F.coalesce(F.abs(F.col("apart") - F.col("o_apart")) > most, F.lit(False))
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"o_{p}"))) for p in PARITIES), F.lit(0))
    pairs = pairs.where((total - 2 * shared_at_most <= most) & ~decided & (differing <= most))
    return pairs.select(F.least("id", "o_id").alias("a"), F.greatest("id", "o_id").alias("b")).distinct()
