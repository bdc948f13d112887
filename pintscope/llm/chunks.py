"""Texts as chunks between ASCII white space, and a memo of what was computed for recent chunks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")
WINDOW = 1 << 16


def windows(data: bytes) -> Iterator[list[bytes]]:
    """The chunks of ``data`` in order, in lists that cover about 64 KiB each, so memory doesn't follow the text."""
    at = 0
    while at < len(data):
        cut = SPACE.search(data, at + WINDOW)
        end = cut.start() if cut else len(data)
        yield data[at:end].split()
        at = end


class ChunkMemo:
    """Results by chunk. Keeps those used last: up to twice ``limit`` bytes of chunks."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable], limit: int = 5_000_000):
        self.compute, self.limit, self.size = compute, limit, 0
        self.known: dict[bytes, object] = {}
        self.older: dict[bytes, object] = {}

    def look_up(self, chunks: list[bytes]) -> Iterator:
        """The result of each of ``chunks``; those that aren't known are computed together."""
        wanted = set(chunks)
        new = wanted.difference(self.known)
        if new:
            if self.size > self.limit:
                self.older, self.known, self.size, new = self.known, {}, 0, wanted
            self.size += sum(map(len, new))
            fresh = [c for c in new if c not in self.older]
            self.known.update((c, self.older[c]) for c in new if c in self.older)
            self.known.update(zip(fresh, self.compute(fresh)))
        return map(self.known.__getitem__, chunks)

    def whole(self, data: bytes | None) -> Iterator:
        """The results of all chunks of a text, in order."""
        return chain.from_iterable(map(self.look_up, windows(data or b"")))


_MEMOS: dict[tuple, ChunkMemo] = {}


def shared_memo(key: tuple, build: Callable[[], Callable[[list[bytes]], Iterable]], limit: int = 5_000_000) -> ChunkMemo:
    """The memo of ``key`` in this Python worker, kept from task to task; one of another key goes."""
    if key not in _MEMOS:
        _MEMOS.clear()
        _MEMOS[key] = ChunkMemo(build(), limit)
    return _MEMOS[key]
