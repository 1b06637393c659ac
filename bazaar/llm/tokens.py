"""Encode texts with a saved tokenizer, reusing the ids of repeated words.

Some tokenizers treat every run of letters on its own and drop white space.  For these,
each distinct word is encoded once and its ids are kept for later batches of the same
Python worker; the ids are those of encoding the whole text.  Other tokenizers encode
whole texts.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bazaar.llm.words import WHITE_SPACE, WordCutter, plain_strings, slices

#: Words whose ids a Python worker keeps; beyond it starts anew, to bound its memory.
KEPT_WORDS = 600_000

#: The split pattern of tokenizers that drop white space and join no two kinds of characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return TokenEncoder(path)


def _piece_cutter() -> WordCutter:
    """Cuts between letters, digits and other ASCII characters, where such tokenizers do.

    Apostrophes and characters beyond ASCII stay with their neighbours, since contractions
    and accents depend on them.
    """
    letter, other, digit, joined = 1, 2, 3, 4
    classes = np.full(256, other)
    classes[128:] = joined
    classes[ord("'")] = joined
    classes[65:91] = classes[97:123] = letter
    classes[48:58] = digit
    classes[list(WHITE_SPACE)] = 0
    cuts = ((letter, other), (other, letter), (letter, digit), (digit, letter), (digit, other), (other, digit), (digit, digit))
    return WordCutter(classes, cuts, lower=True)


class TokenEncoder:
    """Token ids of texts under one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        steps = json.dumps(parts["pre_tokenizer"]), json.dumps(parts["normalizer"])
        self.by_word = json.dumps(WORD_PATTERN) in steps[0] and '"Removed"' in steps[0] and '"Lowercase"' in steps[1]
        self.special = [x["content"] for x in parts["added_tokens"]]
        self.cutter = _piece_cutter()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order (uint32), and how many ids each text has."""
        parts = [self._encode_slice(part) for part in slices(plain_strings(texts), 1 << 23)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([n for _, n in parts])

    def forget(self, beyond: int = 0) -> None:
        """Frees the kept words if there are more than ``beyond``."""
        if len(self.known) > beyond:
            self.known.clear()

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word or any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            return _joined([e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)])
        words, per_text = self.cutter.cut(texts)
        coded = words.dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, ids), np.int32, len(ids)) >> 2
        flat = np.frombuffer(b"".join(ids), np.uint32)
        code = coded.indices.to_numpy()
        ends = np.zeros(len(code) + 1, np.int32)
        length = size[code]
        np.cumsum(length, out=ends[1:])
        shift = (np.cumsum(size, dtype=np.int32) - size)[code] - ends[:-1]
        source = np.repeat(shift, length)
        source += np.arange(ends[-1], dtype=np.int32)
        bounds = ends[np.concatenate([[0], np.cumsum(per_text)])]
        return flat[source], np.diff(bounds).astype(np.int64)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        tokenize = self.tokenizer.model.tokenize
        mixed = []
        for word in new:
            if word.isascii() and word.isprintable() and "'" not in word:
                known[word] = np.array([t.id for t in tokenize(word)], np.uint32).tobytes()
            else:
                mixed.append(word)
        for word, found in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)):
            known[word] = np.array(found.ids, np.uint32).tobytes()
        return [known[w] for w in words]


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())), sizes


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the sizes with it."""
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
