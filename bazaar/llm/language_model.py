"""Score texts with a neural log-bilinear language model over word classes.

The most frequent words have a class of their own; all others share one.  A word's class is
predicted from the classes of the two words before it: their vectors, each through a matrix
of its place, add up to a predicted vector, whose products with all class vectors give the
normalised probabilities.  Within the shared class, words follow their smoothed counts.

A text's probability is the mean of that by the network and that by the classes' shares
alone.  So texts unlike those that the network learned from last, such as rare ones beside
many copies, never fall below half their probability by counts.

Counts are taken over all training documents.  The network is trained by noise-contrastive
estimation on all of them as well: every task trains a copy on its own documents, in steps
that mix the words of many of them, and the copies are averaged by their number of tokens.

Every text ends with an end token.  A null or empty text is that token alone.  Without
training documents all words are unseen.  Rows that share an id get the sum of their scores.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.columns import stored
from bazaar.llm.words import WHITE_SPACE, WordCutter, plain_strings, slices

#: Words with at least this share of all tokens are known to every task: 50,000 at most.
FREQUENT_SHARE = 1 / 50_000
CLASSES, SIZE = 512, 24
BATCH, NOISE, RATE = 4096, 128, 0.05
#: No vector, matrix or bias moves further in a step; a word that fills a batch would overshoot.
LONGEST = 0.2
#: Hash of the end token, which no word has.
END = np.uint64(0)

DOC = "doc_id long, n_tokens long, known long, log_counts double, neural double, shared long, rare array<long>, times array<int>"


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words with an end token after each text, and the texts' sizes, in slices."""
    cutter = WordCutter.separated_by(WHITE_SPACE, lower=True)
    for part in slices(texts, 1 << 22):
        words, sizes = cutter.cut(part)
        coded = words.dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.maximum(pd.util.hash_array(names, categorize=False), 1)[coded.indices.to_numpy()] if len(names) else np.zeros(0, np.uint64)
        yield np.insert(hashes, np.cumsum(sizes), END), sizes + 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a task, in parts that merge many batches."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for tokens, _ in _tokens(plain_strings(batch.column(0))):
            new, times = np.unique(tokens, return_counts=True)
            words, where = np.unique(np.concatenate([words, new]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, times]), len(words)).astype(np.int64)
            if len(words) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])
                words, counts = words[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


@dataclass
class Vocabulary:
    """Totals over the training tokens, and the sorted frequent words with their counts."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray = field(init=False)
    shares: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.classes = np.zeros(len(self.words) + 1, np.int32)
        top = np.argsort(-self.counts, kind="stable")[: CLASSES - 1]
        self.classes[top] = np.arange(1, len(top) + 1)
        mass = np.zeros(CLASSES)
        mass[1 : len(top) + 1] = self.counts[top] + 1.0
        self.other = max(self.tokens + self.distinct + 1 - mass.sum(), 1.0)
        mass[0] = self.other
        self.shares = np.maximum(mass / mass.sum(), 1e-12)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's place among the frequent words, or their number if it is none."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, len(self.words))


class LogBilinear:
    """Class vectors, a matrix for each of the two context places, and a bias per class."""

    def __init__(self, shares: np.ndarray, values: np.ndarray | None = None):
        rng = np.random.default_rng(5)
        shapes = (CLASSES + 1, SIZE), (CLASSES, SIZE), (2, SIZE, SIZE), (CLASSES,)
        if values is None:
            start = [rng.normal(0, 0.1, shapes[0]), rng.normal(0, 0.1, shapes[1]), np.stack([np.eye(SIZE)] * 2), np.log(shares)]
            values = np.concatenate([v.ravel() for v in start])
        cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        self.context, self.target, self.places, self.bias = (v.reshape(s).astype(np.float32) for v, s in zip(np.split(values, cuts), shapes))
        self.shares = shares

    def values(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in (self.context, self.target, self.places, self.bias)]).astype(np.float64)

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """Predicted vectors for rows of two context classes."""
        return self.context[before[:, 0]] @ self.places[0] + self.context[before[:, 1]] @ self.places[1]

    def learn(self, before: np.ndarray, word: np.ndarray, rng: np.random.Generator) -> None:
        """One noise-contrastive step: tell the true classes from noise drawn by their shares."""
        noise = rng.choice(CLASSES, NOISE, p=self.shares)
        vector, log_noise = self.predicted(before), np.log(NOISE * self.shares).astype(np.float32)
        own = (vector * self.target[word]).sum(1) + self.bias[word] - log_noise[word]
        other = vector @ self.target[noise].T + self.bias[noise] - log_noise[noise]
        up, down = 1 / (1 + np.exp(own)), -1 / (1 + np.exp(-other))
        to_vector = up[:, None] * self.target[word] + down @ self.target[noise]
        scale = np.float32(RATE * 32 / len(word))
        _add_rows(self.target, np.append(word, noise), scale * np.vstack([up[:, None] * vector, down.T @ vector]))
        self.bias += np.clip(scale * np.bincount(np.append(word, noise), np.append(up, down.sum(0)), CLASSES), -LONGEST, LONGEST).astype(np.float32)
        for place in (0, 1):
            vectors = self.context[before[:, place]]
            _add_rows(self.context, before[:, place], scale * (to_vector @ self.places[place].T))
            self.places[place] += _shortened((scale * 0.1 * (vectors.T @ to_vector)).reshape(1, -1)).reshape(SIZE, SIZE)

    def log_probabilities(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each class after its two context classes."""
        key = before[:, 0].astype(np.int64) * (CLASSES + 1) + before[:, 1]
        distinct, where = np.unique(key, return_inverse=True)
        order = np.argsort(where, kind="stable")
        ends = np.cumsum(np.bincount(where, minlength=len(distinct)))
        out = np.empty(len(word), np.float64)
        for low in range(0, len(distinct), 8192):
            part = distinct[low : low + 8192]
            scores = self.predicted(np.stack([part // (CLASSES + 1), part % (CLASSES + 1)], 1)) @ self.target.T + self.bias
            scores -= scores.max(1, keepdims=True)
            total = np.log(np.exp(scores).sum(1))
            rows = order[ends[low - 1] if low else 0 : ends[min(low + 8192, len(distinct)) - 1]]
            out[rows] = scores[where[rows] - low, word[rows]] - total[where[rows] - low]
        return out / np.log(10)


def _shortened(change: np.ndarray) -> np.ndarray:
    """Each row with a length of at most ``LONGEST``."""
    return change * np.minimum(1, LONGEST / np.maximum(np.linalg.norm(change, axis=1, keepdims=True), 1e-12))


def _add_rows(table: np.ndarray, rows: np.ndarray, change: np.ndarray) -> None:
    """Adds the sum of the rows of ``change`` that name a row of ``table`` to it, shortened."""
    order = np.argsort(rows, kind="stable")
    named, first = np.unique(rows[order], return_index=True)
    table[named] += _shortened(np.add.reduceat(change[order], first, axis=0))


def _before(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The classes of the two tokens before each token; ``CLASSES`` stands for a text's start."""
    first = np.cumsum(sizes) - sizes
    padded = np.concatenate([[CLASSES, CLASSES], classes])
    out = np.stack([padded[:-2], padded[1:-1]], 1)
    out[first] = CLASSES
    second = (first + 1)[sizes > 1]
    out[second, 0] = CLASSES
    return out


def _train(batches: Iterator[pa.RecordBatch], known: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Trains a copy of the network on a task's documents; returns its weighted values."""
    model, rng, seen = LogBilinear(known.shares), np.random.default_rng(3), 0
    for batch in batches:
        for tokens, sizes in _tokens(plain_strings(batch.column(0))):
            classes = known.classes[known.places(tokens)]
            before, order = _before(classes, sizes), rng.permutation(len(classes))
            for low in range(0, len(classes), BATCH):
                step = order[low : low + BATCH]
                model.learn(before[step], classes[step], rng)
            seen += len(classes)
    values = np.append(model.values() * seen, seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["at", "value"])


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The totals and frequent words of a table of words and their counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = counts.where(F.col("n") >= max(1, total["n"] * FREQUENT_SHARE)).toPandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(total["n"], total["v"], words[order], frequent["n"].to_numpy(np.int64)[order])


def train(texts: DataFrame, known: Vocabulary) -> LogBilinear:
    """The average of the networks that the tasks trained on the one-column table ``texts``."""
    parts = texts.mapInArrow(functools.partial(_train, known=known), "at int, value double")
    values = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()
    return LogBilinear(known.shares, values[:-1] / values[-1] if len(values) and values[-1] else None)


def _either(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Log10 probability of texts that come from either of two models, each as likely beforehand."""
    return np.logaddexp(first * np.log(10), second * np.log(10)) / np.log(10) - np.log10(2)


def _score(batches: Iterator[pa.RecordBatch], known: Vocabulary, model: LogBilinear) -> Iterator[pa.RecordBatch]:
    """Everything about a document but the counts of its rare words, which it lists."""
    log_count, log_share = np.append(np.log10(known.counts + 1.0), 0.0), np.log10(known.shares)
    for batch in batches:
        low = 0
        for tokens, sizes in _tokens(plain_strings(batch.column(1))):
            place = known.places(tokens)
            classes, rare = known.classes[place], place == len(known.words)
            first = np.cumsum(sizes) - sizes
            per_text = lambda values: np.add.reduceat(values, first)
            neural = _either(per_text(model.log_probabilities(_before(classes, sizes), classes)), per_text(log_share[classes]))
            shared_logs = np.where(classes == 0, log_count[place], 0.0)
            document = np.repeat(np.arange(len(sizes)), sizes)[rare]
            words, own = tokens[rare], np.zeros(len(sizes) + 1, np.int32)
            order = np.lexsort((words, document))
            words, document = words[order], document[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (document[1:] != document[:-1])
            at = np.flatnonzero(new)
            np.cumsum(np.bincount(document[at], minlength=len(sizes)), out=own[1:])
            lists = [pa.ListArray.from_arrays(own, pa.array(v)) for v in (words[at].view(np.int64), np.diff(np.append(at, len(words))).astype(np.int32))]
            numbers = [sizes, per_text((~rare).astype(np.int64)), per_text(log_count[place]), neural + per_text(shared_logs), per_text((classes == 0).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(sizes)), *map(pa.array, numbers), *lists], ["doc_id", "n_tokens", "known", "log_counts", "neural", "shared", "rare", "times"])
            low += len(sizes)


def score_documents(docs: DataFrame, held_out: str = "held_out", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: sizes, its log10 probability by counts alone, and by the network.

    Learns from the rows whose boolean column ``held_out`` isn't true.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    and ``score``.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    texts = docs.where("NOT held_out").select("text")
    counts = stored(texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    known = vocabulary(counts)
    scored = stored(docs.select("doc_id", "text").mapInArrow(functools.partial(_score, known=known, model=train(texts, known)), DOC), "text-scores")
    rare = scored.select("doc_id", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("doc_id", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    found = rare.join(counts, "word").groupBy("doc_id").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "known", "log_counts", "neural", "shared")]
    joined = scored.groupBy("doc_id").agg(*sums).join(found, "doc_id", "left").fillna(0, ["rare_known", "rare_logs"])
    log_total = float(np.log10(known.tokens + known.distinct + 1))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("rare_known")).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_logs") - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("neural") + F.col("rare_logs") - F.col("shared") * float(np.log10(known.other))).alias("score"),
    )
