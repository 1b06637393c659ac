"""Workers return the memory that a batch needed before the next one and when they are done."""

from __future__ import annotations

import pyarrow as pa

from bazaar.llm import memory, set_join


def test_memory_is_returned_after_each_batch_and_at_the_end(monkeypatch):
    returned = []
    monkeypatch.setattr(memory, "release_memory", lambda: returned.append(1))
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": ["a b c", None]})
    found = [len(b) for b in set_join._sets(iter([batch] * 3), width=2)]
    assert found == [2, 2, 2] and len(returned) == 4
