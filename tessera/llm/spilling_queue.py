"""A priority queue whose overflow goes to the executor's own spill folders, as Spark's sorts do."""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator

LIMIT = 200_000
_CHUNK = 1000


class SpillingQueue:
    """Entries are tuples that begin with their key and leave in its order. Above ``limit`` entries in
    memory, all of them are written as a sorted run, of which only the next chunk is read back."""

    def __init__(self, limit: int = LIMIT):
        self.limit = limit
        self._heap: list[tuple] = []
        self._heads: list[tuple] = []      # (next entry of a run, its number)
        self._runs: list[Iterator[tuple]] = []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) > self.limit:
            self._runs.append(self._spill())
            self._heap = []
            self._advance(len(self._runs) - 1)

    def _spill(self) -> Iterator[tuple]:
        folders = [f for f in os.environ.get("SPARK_LOCAL_DIRS", "").split(",") if f]
        file = tempfile.TemporaryFile(dir=folders[0] if folders else None)
        entries = sorted(self._heap)
        for i in range(0, len(entries), _CHUNK):
            pickle.dump(entries[i:i + _CHUNK], file)
        file.seek(0)
        return self._read(file, len(entries))

    @staticmethod
    def _read(file, n: int) -> Iterator[tuple]:
        with file:
            while n:
                chunk = pickle.load(file)
                n -= len(chunk)
                yield from chunk

    def _advance(self, run: int) -> None:
        entry = next(self._runs[run], None)
        if entry is not None:
            heapq.heappush(self._heads, (entry, run))

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Removes and returns the entries with this key, which must be the smallest one left."""
        size = len(key)
        while self._heap and self._heap[0][:size] == key:
            yield heapq.heappop(self._heap)
        while self._heads and self._heads[0][0][:size] == key:
            entry, run = heapq.heappop(self._heads)
            self._advance(run)
            yield entry
