"""Looking up very many names in texts at once.

A text's bytes are hashed from every place, all places of many texts together.  Places
where no name begins are given up after a few bytes, so the work per text hardly depends
on the number of names.  Hashes only propose: whoever uses them compares the texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes that decide whether a name may begin at a place.
BEGINNING = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
# Texts hashed together.
_ROWS = 2000


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last ends; null texts are empty."""
    parts = [t or b"" for t in texts.to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64), np.cumsum([0, *map(len, parts)])


def _longer(running: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of stretches that grow by one byte each."""
    with np.errstate(over="ignore"):
        running = (running + following + np.uint64(1)) * _FACTOR
    return running ^ running >> np.uint64(32)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _FILTER_BITS)


def _hash_names(names: pa.Array) -> pa.Array:
    codes, edges = _joined(names)
    sizes = np.diff(edges)
    running, beginning = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
    for k in range(int(sizes.max(initial=0))):
        more = np.flatnonzero(sizes > k)
        running[more] = _longer(running[more], codes[edges[more] + k])
        if k < BEGINNING:
            beginning[more] = running[more]
    return pa.StructArray.from_arrays(
        [pa.array(beginning.view(np.int64)), pa.array(running.view(np.int64)), pa.array(sizes, pa.int32())],
        ["beginning", "hash", "size"])


def _hashed(name: str) -> Column:
    """Hashes of a name's beginning and of all of it, and its length in bytes."""
    return F.arrow_udf(_hash_names, "beginning long, hash long, size int")(F.col(name).cast("binary"))


class NameIndex:
    """Hashes of names by their length in bytes, and of their beginnings."""

    def __init__(self, beginnings: np.ndarray, hashes: np.ndarray, sizes: np.ndarray):
        self.begins = np.zeros(1 << _FILTER_BITS, bool)
        self.begins[_slots(beginnings[sizes > BEGINNING])] = True
        self.whole = np.zeros(1 << _FILTER_BITS, bool)
        self.whole[_slots(hashes)] = True
        self.by_size = {int(n): np.unique(hashes[sizes == n]) for n in np.unique(sizes[sizes > 0])}

    def _named(self, size: int, running: np.ndarray) -> np.ndarray:
        """Which of the hashes, of stretches of one size, are those of names."""
        names = self.by_size.get(size)
        if names is None:
            return np.zeros(0, np.int64)
        likely = np.flatnonzero(self.whole[_slots(running)])
        at = np.searchsorted(names, running[likely]).clip(0, len(names) - 1)
        return likely[names[at] == running[likely]]

    def find(self, texts: pa.Array) -> pa.Array:
        """Hashes of the names that stand in each text, each once."""
        codes, edges = _joined(texts)
        longest = max(self.by_size, default=0)
        rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

        def text_of(place: np.ndarray) -> np.ndarray:
            return np.searchsorted(edges, place, side="right") - 1

        # Beginnings are hashed from every place, even where they run into the next text.
        running = np.zeros(len(codes) + 1, np.uint64)
        for size in range(1, min(BEGINNING, longest) + 1):
            running = _longer(running[:-1], codes[size - 1:])
            place = self._named(size, running)
            row = text_of(place)
            within = place + size <= edges[row + 1]
            rows.append(row[within])
            found.append(running[place[within]])
        place = np.flatnonzero(self.begins[_slots(running)]) if longest > BEGINNING else np.zeros(0, np.int64)
        running, end = running[place], edges[text_of(place) + 1]
        for size in range(BEGINNING + 1, longest + 1):
            fits = np.flatnonzero(place + size <= end)
            place, end = place[fits], end[fits]
            running = _longer(running[fits], codes[place + size - 1])
            hit = self._named(size, running)
            rows.append(text_of(place[hit]))
            found.append(running[hit])
        pairs = np.unique(np.stack((np.concatenate(rows).astype(np.uint64), np.concatenate(found))), axis=1)
        cuts = np.searchsorted(pairs[0], np.arange(len(texts) + 1, dtype=np.uint64))
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs[1].view(np.int64)))


@lru_cache(maxsize=2)
def _index(beginnings: bytes, hashes: bytes, sizes: bytes) -> NameIndex:
    return NameIndex(np.frombuffer(beginnings, np.uint64), np.frombuffer(hashes, np.uint64), np.frombuffer(sizes, np.int32))


def with_hash(names: DataFrame, name: str, column: str) -> DataFrame:
    """``names`` with the hash of each name under which `names_within` reports it."""
    return names.withColumn(column, _hashed(name)["hash"])


def names_within(names: DataFrame, name: str, text: Column) -> Column:
    """The hashes of all ``names`` that stand anywhere in ``text``, each once.

    A few numbers per name are sent to every task.
    """
    numbers = names.select(_hashed(name).alias("n")).select("n.*").distinct().toArrow()
    shared = names.sparkSession.sparkContext.broadcast(tuple(c.to_numpy().tobytes() for c in numbers.columns))

    @F.arrow_udf("array<long>")
    def find(texts: pa.Array) -> pa.Array:
        index = _index(*shared.value)
        return pa.concat_arrays([
            index.find(texts.slice(start, _ROWS)) for start in range(0, max(1, len(texts)), _ROWS)])

    return find(text.cast("binary"))
