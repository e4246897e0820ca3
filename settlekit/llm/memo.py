"""Work once per distinct word instead of once per word.

Text repeats its words, so tasks that derive something from each word remember the
results. The memory is bounded: beyond the limit it starts anew, which costs time but
never changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from sys import getsizeof
from typing import Any

#: What this Python worker built last. Workers outlive stages, so older objects must go.
_built: dict[tuple, Any] = {}
#: Bytes that a dictionary entry takes besides its key and value.
_ENTRY = 100


def built_once(kind: str, source: bytes, build: Callable[[bytes], Any]) -> Any:
    """``build(source)``, kept for the worker's next tasks until it builds something else."""
    key = (kind, hashlib.sha256(source).digest())
    if key not in _built:
        _built.clear()
        _built[key] = build(source)
    return _built[key]


def forget_built() -> None:
    """Let go of what earlier stages left in this worker; for functions that need its memory."""
    _built.clear()


class WordMemo:
    """What ``compute`` gives for words, remembered in up to about ``limit`` bytes."""

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 40 << 20):
        self.compute, self.limit = compute, limit
        self.known: dict = {}
        self.used = 0

    def of(self, words: list) -> dict:
        """A mapping that holds every word of ``words``; valid until the next call."""
        known = self.known
        missing = set(words).difference(known)
        if missing:
            if self.used > self.limit:
                known.clear()
                self.used, missing = 0, set(words)
            new = list(missing)
            values = list(self.compute(new))
            known.update(zip(new, values))
            self.used += sum(map(getsizeof, new)) + sum(map(getsizeof, values)) + _ENTRY * len(new)
        return known

    def each(self, words: list) -> list:
        """The values of ``words`` in their order, with a single look at those known already."""
        values = list(map(self.known.get, words))
        missing = {w for w, v in zip(words, values) if v is None}
        if missing:
            new = self.of(list(missing))
            values = [new[w] if v is None else v for w, v in zip(words, values)]
        return values
