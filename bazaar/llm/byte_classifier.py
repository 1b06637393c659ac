"""Score texts with a small convolutional network over their bytes.

Learned filters slide over the whole text.  Their highest answers in each chunk of the
text are kept, where neighbouring chunks overlap by all but one byte of a filter; the mean
and the maximum over the chunks then give one probability.  The network is trained on a
bounded sample of labelled documents and applied to every document in the tasks.

A null or empty text is scored as a single zero byte.  Labels that are null or belong to no
document are ignored.  Without labels of both classes every score is the share of label 1,
or one half if there is no label at all.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.words import plain_strings, slices, text_bytes

#: Labelled documents to train on, and the longest of them in characters.
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 20_000

WIDTH, FILTERS, CHUNK = 5, 16, 512
EPOCHS, BATCH, RATE = 8, 32, 0.01
#: Bytes that pass through the filters at once.
BLOCK = 1 << 17


class ByteNetwork:
    """Filters as one weight per place, byte and filter, and a logistic output."""

    def __init__(self, prior: float = 0.5, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.bias = np.array([np.log(prior / (1 - prior)) if 0 < prior < 1 else 0.0], np.float32)
        self.constant: float | None = None

    @staticmethod
    def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All bytes, with zeros between texts; where chunks start; and each text's first chunk."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets).astype(np.int64)
        room = np.maximum(sizes, 1) + WIDTH - 1
        begins = np.cumsum(room) - room
        padded = np.zeros(room.sum(), np.uint8)
        padded[np.arange(len(data)) + np.repeat(begins - offsets[:-1], sizes)] = data
        n_chunks = -(-np.maximum(sizes, 1) // CHUNK)
        first = np.cumsum(n_chunks) - n_chunks
        starts = np.repeat(begins, n_chunks) + (np.arange(n_chunks.sum()) - np.repeat(first, n_chunks)) * CHUNK
        return padded, starts, first

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Every filter's answer at every byte but the last few."""
        n = len(data) - WIDTH + 1
        out = self.filters[0][data[:n]]
        for place in range(1, WIDTH):
            out += self.filters[place][data[place : place + n]]
        return out

    def highest(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The highest answer of every filter in every chunk, 0 at least."""
        ends, parts, low = np.append(starts[1:], len(data) - WIDTH + 1), [], 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + BLOCK, side="right")))
            parts.append(np.maximum.reduceat(self.answers(data[starts[low] : ends[high - 1] + WIDTH - 1]), starts[low:high] - starts[low]))
            low = high
        return np.maximum(np.concatenate(parts), 0)

    def combine(self, best: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean and maximum over each text's chunks."""
        sizes = np.diff(np.append(first, len(best)))
        return np.hstack([np.add.reduceat(best, first) / sizes[:, None], np.maximum.reduceat(best, first)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        out = []
        for part in slices(texts):
            data, starts, first = self.chunks(part)
            out.append(self.combine(self.highest(data, starts), first) @ self.weights + self.bias)
        return 1 / (1 + np.exp(-np.concatenate(out).astype(np.float64))) if out else np.zeros(0)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log loss; only the highest answer of a chunk passes one on."""
        data, starts, first = self.chunks(texts)
        answers, ends = self.answers(data), np.append(starts[1:], len(data) - WIDTH + 1)
        at = np.stack([answers[a:b].argmax(0) + a for a, b in zip(starts, ends)])
        best = np.maximum(np.take_along_axis(answers, at, 0), 0)
        vector = self.combine(best, first)
        error = (1 / (1 + np.exp(-(vector @ self.weights + self.bias))) - labels) / len(labels)
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(best))))
        share = (error / np.bincount(owner))[owner, None] * self.weights[:FILTERS]
        share = share + (best == vector[owner, FILTERS:]) * error[owner, None] * self.weights[FILTERS:]
        share = np.where(best > 0, share, 0).astype(np.float32)
        change = np.zeros_like(self.filters)
        for place in range(WIDTH):
            np.add.at(change[place], (data[at + place], np.arange(FILTERS)[None, :]), share)
        return [change, vector.T @ error, np.array([error.sum()])]

    def fit(self, texts: pa.Array, labels: np.ndarray, seed: int = 11) -> ByteNetwork:
        """Trains on shuffled batches with adaptive step sizes."""
        rng, values = np.random.default_rng(seed), [self.filters, self.weights, self.bias]
        mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(labels))
            for low in range(0, len(order), BATCH):
                rows, step = order[low : low + BATCH], step + 1
                rate = RATE * (1 - epoch / EPOCHS)
                for v, m, s, g in zip(values, mean, square, self.gradients(texts.take(pa.array(rows)), labels[rows])):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
        return self


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> ByteNetwork:
    """A network trained on at most ``rows`` labelled documents of at most ``chars`` characters.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` 0 or 1.  The
    sample is drawn by a hash of the id and is the same on every run.  Ids are drawn first, so
    only the texts of the sample are moved.  Of rows that share an id, the smallest text and
    label count.
    """
    short = docs.where(F.length("text") <= chars)
    truths = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    drawn = short.select("doc_id").join(truths, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = short.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sample = texts.toPandas().sort_values("doc_id")
    truth = sample["label"].to_numpy(np.float32)
    network = ByteNetwork(float(truth.mean()) if len(truth) else 0.5)
    if len(set(truth)) < 2:
        network.constant = float(truth.mean()) if len(truth) else 0.5
        return network
    return network.fit(pa.array(sample["text"], pa.string()), truth)


def _score(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(network.score(plain_strings(batch.columns[-1])), pa.float64())], [*batch.schema.names[:-1], "score"])


def score_texts(docs: DataFrame, network: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every document."""
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(functools.partial(_score, network=network), f"`{key}` {kind}, score double")
