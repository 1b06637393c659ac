"""Format conversations as token ids with a loss mask, and read them back.

A turn is ``<s>`` role ``[INST]`` text ``</s>``.  Roles and texts are encoded each for
itself, and the three marks are spliced in as reserved ids beyond the vocabulary, so no
text can imitate a mark.  Control strings that stand in a role or text are also escaped
there, so that the formatted conversation can be shown as plain text and still be read.

Turns are ordered by number, then role and text; nulls come first.  A null role or text is
empty.  Repeated turns are kept.  Conversations with a null id form one conversation.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tokens import encoder
from bazaar.llm.words import plain_strings

MARKS = ("<s>", "[INST]", "</s>")
CONTROL = (*MARKS, "[/INST]")

_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_ESCAPED = re.compile(r"\\(\\?)")

SEGMENTS = "conv_id long, turn long, role string, text string, role_ids array<int>, text_ids array<int>"
READ = "conv_id long, turns array<struct<role:string,text:string>>, loss array<string>, formatted string"


def escape(text: str) -> str:
    """The text with backslashes doubled and one put into every control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame, tokenizer: str, learn: str = "assistant") -> DataFrame:
    """Per conversation: ``conv_id``, ``ids`` and the ``loss`` ranges of ids to learn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A loss range is the first id
    and the number of ids of a text whose role is ``learn``.
    """
    first = encoder(tokenizer).tokenizer.get_vocab_size()
    segments = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(functools.partial(_encode_turns, tokenizer=tokenizer), SEGMENTS)
    grouped = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids"))).alias("t"))
    mark = [F.array(F.lit(first + i)) for i in range(3)]
    ids = F.flatten(F.transform("t", lambda t: F.concat(mark[0], t["role_ids"], mark[1], t["text_ids"], mark[2])))
    size = lambda t: F.size(t["role_ids"]) + F.size(t["text_ids"]) + 3
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def step(done, t):
        text = F.struct((done["at"] + 2 + F.size(t["role_ids"])).alias("start"), F.size(t["text_ids"]).alias("length"))
        return F.struct((done["at"] + size(t)).alias("at"), F.when(t["role"] == learn, F.concat(done["loss"], F.array(text))).otherwise(done["loss"]).alias("loss"))

    return grouped.select("conv_id", ids.alias("ids"), F.aggregate("t", begin, step, lambda done: done["loss"]).alias("loss"))


def _encode_turns(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    plain = encoder(tokenizer).tokenizer
    plain.encode_special_tokens = True
    for batch in batches:
        role, text = (plain_strings(batch.column(i)) for i in (2, 3))
        ids = [pa.array([e.ids for e in plain.encode_batch([escape(t) for t in part.to_pylist()], add_special_tokens=False)], pa.list_(pa.int32())) for part in (role, text)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), role, text, *ids], ["conv_id", "turn", "role", "text", "role_ids", "text_ids"])


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation, from its ids and loss ranges: turns, texts to learn, and plain text."""
    return formatted.select("conv_id", "ids", "loss").mapInArrow(functools.partial(_decode, tokenizer=tokenizer), READ)


def _decode(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    plain = encoder(tokenizer).tokenizer
    first = plain.get_vocab_size()
    for batch in batches:
        rows = []
        for conversation in batch.to_pylist():
            ids = np.array(conversation["ids"], np.int64)
            marks = np.flatnonzero(ids >= first)
            texts = plain.decode_batch([ids[a + 1 : b].tolist() for a, b in zip(marks, marks[1:])], skip_special_tokens=False)
            turns = [{"role": unescape(r), "text": unescape(t)} for r, t in zip(texts[::3], texts[1::3])]
            loss = plain.decode_batch([ids[x["start"] : x["start"] + x["length"]].tolist() for x in conversation["loss"]], skip_special_tokens=False)
            shown = "".join(MARKS[ids[m] - first] + t for m, t in zip(marks, [*texts, ""]))
            rows.append({"conv_id": conversation["conv_id"], "turns": turns, "loss": [unescape(t) for t in loss], "formatted": shown})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss", pa.list_(pa.string())), ("formatted", pa.string())]))
