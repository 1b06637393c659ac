"""Raw token-id files with a minimal perfect hash index for access by document key.

``write_store`` encodes documents in key order into shard files that hold nothing but
ids, ``build_index`` maps every key to the place of its ids, and ``read_store`` looks
keys up and returns their ids.  An index bucket keeps about two bits and a short
fingerprint per key in place of the key itself, and finds any key in constant time.

Keys are integers.  A null text counts as empty.  Documents that share a key are all
stored; the index points to the first of them.  Documents with a null key are stored
but can't be looked up.  An empty table gives an empty store.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tokens import encoder, with_end

#: Keys in one bucket of the index, on average.
BUCKET_KEYS = 4096
#: Slots of a hash level per key that it has to place.
SLOTS_PER_KEY = 2

ENTRY = "key long, shard int, first long, n_tokens long"
BUCKET = "bucket long, buckets long, levels binary, fingerprints binary, shards binary, firsts binary, sizes binary"


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all documents into ``folder``: id files in key order, entries and index.

    Every document's ids are followed by ``end_id``.  Ids take two bytes if the
    vocabulary allows it, else four; the files' extension says which.
    """
    largest = max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id)
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    write = functools.partial(_write_shard, folder=folder, tokenizer=tokenizer, end_id=end_id, kind="uint16" if largest < 1 << 16 else "uint32")
    ordered.mapInArrow(write, ENTRY).write.parquet(f"{folder}/entries")
    build_index(docs.sparkSession.read.parquet(f"{folder}/entries")).write.parquet(f"{folder}/index")


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    """One task's documents to one id file, which appears under its name once complete."""
    shard, written = TaskContext.get().partitionId(), 0
    files, root = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(f"{root}/ids", recursive=True)
    name = f"{root}/ids/{shard:06d}.{kind}"
    part = f"{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        for batch in batches:
            ids, sizes = with_end(*encoder(tokenizer).encode(batch.column(1)), end_id)
            out.write(ids.astype(kind).tobytes())
            firsts = written + np.cumsum(sizes) - sizes
            written += len(ids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(sizes), shard, np.int32)), pa.array(firsts), pa.array(sizes)], ["key", "shard", "first", "n_tokens"])
    files.move(part, name)


def build_index(entries: DataFrame) -> DataFrame:
    """One row per bucket of keys, with the hash function and the places of its keys."""
    buckets = max(1, round(entries.count() / BUCKET_KEYS))
    places = entries.where("key IS NOT NULL").groupBy("key").agg(F.min(F.struct("shard", "first", "n_tokens")).alias("at"))
    places = places.select(F.xxhash64("key").alias("hash"), "at.*").withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    return places.withColumn("buckets", F.lit(buckets).cast("long")).groupBy("bucket").applyInArrow(_build_bucket, BUCKET)


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit values of the hashes, different at each level."""
    x = hashes + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash function over distinct 64-bit values.

    A value that is alone in its slot of a level is placed there; the others go on to
    the next level.  A value's number is the count of taken slots before its own.
    """
    levels = []
    while len(hashes):
        slots = (_mixed(hashes, len(levels)) % np.uint64(SLOTS_PER_KEY * len(hashes) + 1)).astype(np.int64)
        taken = np.bincount(slots, minlength=SLOTS_PER_KEY * len(hashes) + 1) == 1
        levels.append(taken)
        hashes = hashes[~taken[slots]]
    return levels


def hash_numbers(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The number of each value, or -1 where the function has no slot for it."""
    found, left, base = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for level, taken in enumerate(levels):
        slots = (_mixed(hashes[left], level) % np.uint64(len(taken))).astype(np.int64)
        here = taken[slots]
        found[left[here]] = base + np.cumsum(taken)[slots[here]] - 1
        left, base = left[~here], base + int(taken.sum())
    return found


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (_mixed(hashes, 1000) >> np.uint64(32)).astype(np.uint32)


def _build_bucket(rows: pa.Table) -> pa.Table:
    hashes = rows["hash"].to_numpy().view(np.uint64)
    levels = perfect_hash(hashes)
    order = np.argsort(hash_numbers(levels, hashes))
    sizes = np.array([len(x) for x in levels], np.uint32)
    bits = np.packbits(np.concatenate(levels)).tobytes()
    values = [
        np.uint32(len(levels)).tobytes() + sizes.tobytes() + bits,
        _fingerprints(hashes)[order].tobytes(),
        *(rows[c].to_numpy()[order].astype(np.int64).tobytes() for c in ("shard", "first", "n_tokens")),
    ]
    names = ["levels", "fingerprints", "shards", "firsts", "sizes"]
    return pa.table({"bucket": rows["bucket"][:1], "buckets": rows["buckets"][:1]} | {n: pa.array([v], pa.binary()) for n, v in zip(names, values)})


def look_up(index: DataFrame, keys: DataFrame) -> DataFrame:
    """The place of each distinct key of the one-column table ``keys`` that is stored.

    A key that isn't stored passes for a stored one with a chance of one in four billion.
    """
    first = index.select("buckets").first()
    wanted = keys.toDF("key").select(F.col("key").cast("long")).where("key IS NOT NULL").distinct()
    wanted = wanted.withColumn("hash", F.xxhash64("key")).withColumn("bucket", F.pmod("hash", F.lit(first[0] if first else 1)))
    return wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_look_up_bucket, ENTRY)


def _look_up_bucket(keys: pa.Table, bucket: pa.Table) -> pa.Table:
    if not len(keys) or not len(bucket):
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], ["key", "shard", "first", "n_tokens"])
    stored = {c: bucket[c][0].as_py() for c in ("levels", "fingerprints", "shards", "firsts", "sizes")}
    n_levels = int(np.frombuffer(stored["levels"], np.uint32, 1)[0])
    sizes = np.frombuffer(stored["levels"], np.uint32, n_levels, 4).astype(np.int64)
    bits = np.unpackbits(np.frombuffer(stored["levels"], np.uint8, -1, 4 + 4 * n_levels))[: sizes.sum()].astype(bool)
    hashes = keys["hash"].to_numpy().view(np.uint64)
    number = hash_numbers(np.split(bits, np.cumsum(sizes)[:-1]), hashes)
    known = number >= 0
    known[known] = np.frombuffer(stored["fingerprints"], np.uint32)[number[known]] == _fingerprints(hashes[known])
    number = number[known]
    at = {c: np.frombuffer(stored[c], np.int64)[number] for c in ("shards", "firsts", "sizes")}
    return pa.table({"key": keys["key"].filter(pa.array(known)), "shard": at["shards"].astype(np.int32), "first": at["firsts"], "n_tokens": at["sizes"]})


def read_store(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Per distinct stored key: ``key``, ``start`` (all ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, read from the id files.
    """
    totals = spark.read.parquet(f"{folder}/entries").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    found = look_up(spark.read.parquet(f"{folder}/index"), keys).join(bases, "shard")
    found = found.select("key", "shard", "first", "n_tokens", (F.col("base") + F.col("first")).alias("start"))
    read = functools.partial(_read_ids, folder=folder)
    return found.repartition("shard").sortWithinPartitions("shard", "first").mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def _read_ids(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = pa.fs.FileSystem.from_uri(folder)
    names: dict[int, str] = {}
    for batch in batches:
        if not names:
            names = {int(f.base_name.partition(".")[0]): f.path for f in files.get_file_info(pa.fs.FileSelector(f"{root}/ids")) if f.extension in ("uint16", "uint32")}
        shards = batch.column(1).to_numpy()
        cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for low, high in zip(cuts, cuts[1:]):
            path = names[int(shards[low])]
            with files.open_input_file(path) as source:
                for first in range(low, high, 512):
                    part = batch.slice(first, min(high - first, 512))
                    yield _read_run(source, np.dtype(path.rpartition(".")[2]), part)


def _read_run(source: pa.NativeFile, kind: np.dtype, part: pa.RecordBatch) -> pa.RecordBatch:
    """The ids of documents that follow each other in one file; gaps between them are skipped."""
    firsts, sizes = part.column(2).to_numpy(), part.column(3).to_numpy()
    ends = firsts + sizes
    if ends[-1] - firsts[0] == sizes.sum():
        raw = source.read_at(int(sizes.sum()) * kind.itemsize, int(firsts[0]) * kind.itemsize)
    else:
        raw = b"".join(source.read_at(int(n) * kind.itemsize, int(f) * kind.itemsize) for f, n in zip(firsts, sizes))
    ids = np.frombuffer(raw, kind).astype("<u4")
    return pa.RecordBatch.from_arrays([part.column(0), part.column(4), part.column(3), binary_rows(ids, sizes)], ["key", "start", "n_tokens", "ids"])


def binary_rows(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per row, each of ``size`` consecutive 32-bit ids."""
    bounds = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes * 4, out=bounds[1:])
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
