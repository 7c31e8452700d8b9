"""Looking up very many names in texts that may spell them with one character wrong.

Two texts that differ by one character inserted, deleted or replaced are equal once a
character is left out of one or both.  Hashes of all names without each of their characters
are therefore looked up for every stretch of whole words without each of its own.  Hashes
only propose: whoever uses them compares the texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.operators.word_sets import WORD_CHARACTER

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_FILTER_BITS = 24
# Texts hashed together.
_ROWS = 2000


def _decoded(texts: pa.Array) -> list[str]:
    return [(t or b"").decode("utf-8", "replace") for t in texts.to_pylist()]


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a space after each, and where each text begins."""
    joined = "".join(t + " " for t in texts)
    return np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), np.cumsum([0, *(len(t) + 1 for t in texts)])


class _Stretches:
    """Hashes of stretches of one long text, whole or without one of their characters."""

    def __init__(self, codes: np.ndarray, start: np.ndarray, size: np.ndarray):
        # The longest come first, so those that have a further character are always the first ones.
        order = np.argsort(-size, kind="stable")
        self.start, self.size = start[order], size[order]
        letters = (codes.astype(np.uint64) + np.uint64(1)) * _FACTOR
        letters ^= letters >> np.uint64(29)
        powers, self._unshift = (
            np.cumprod(np.r_[np.uint64(1), np.full(len(codes), b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self._sums = np.r_[np.uint64(0), np.cumsum(letters * powers[:-1])]

    def whole(self) -> np.ndarray:
        return (self._sums[self.start + self.size] - self._sums[self.start]) * self._unshift[self.start]

    def without(self, place: int) -> np.ndarray:
        """Hashes without the character at ``place``, of the stretches that have one there."""
        start = self.start[: np.searchsorted(-self.size, -place)]
        end = start + self.size[: len(start)]
        return (self._sums[start + place] - self._sums[start]) * self._unshift[start] + (
            self._sums[end] - self._sums[start + place + 1]) * self._unshift[start + 1]

    def keys(self):
        yield self.whole()
        for place in range(int(self.size.max(initial=0))):
            yield self.without(place)


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys * _FACTOR >> np.uint64(64 - _FILTER_BITS)


def _hash_names(names: pa.Array) -> pa.Array:
    codes, edges = _joined(_decoded(names))
    stretches = _Stretches(codes, edges[:-1], np.diff(edges) - 1)
    place = np.searchsorted(edges, stretches.start, side="right") - 1
    whole = np.zeros(len(names), np.uint64)
    whole[place] = stretches.whole()
    return pa.array(whole.view(np.int64))


def with_near_hash(names: DataFrame, name: str, column: str) -> DataFrame:
    """``names`` with the hash of each name under which `near_names_within` reports it."""
    return names.withColumn(column, F.arrow_udf(_hash_names, "long")(F.col(name).cast("binary")))


class NearNameIndex:
    """Names by the hashes of what is left of them without one character."""

    def __init__(self, names: list[str]):
        codes, edges = _joined(names)
        stretches = _Stretches(codes, edges[:-1], np.diff(edges) - 1)
        whole, parts = stretches.whole(), list(stretches.keys())
        keys, owners = np.concatenate(parts), np.concatenate([whole[: len(p)] for p in parts])
        order = np.argsort(keys)
        self.keys, self.owners = keys[order], owners[order]
        self.filled = np.zeros(1 << _FILTER_BITS, bool)
        self.filled[_slots(keys)] = True
        sizes = np.unique(stretches.size)
        self.longest = int(sizes.max(initial=0)) + 1
        self.near = np.zeros(self.longest + 1, bool)
        for change in (-1, 0, 1):
            self.near[sizes + change] = True

    def find(self, texts: list[str], words: list[str]) -> pa.Array:
        """Stretches of whole words in each text that may be a name with one character changed.

        ``words`` are the texts with a space for each character that belongs to no word.
        """
        codes, edges = _joined(texts)
        inside = _joined([w[: len(t)].ljust(len(t)) for t, w in zip(texts, words, strict=True)])[0] != ord(" ")
        changes = np.diff(np.r_[False, inside].astype(np.int8))
        starts, ends = np.flatnonzero(changes == 1), np.flatnonzero(changes == -1)
        text_end = edges[np.searchsorted(edges, starts, side="right")]
        first = np.arange(len(starts))
        count = np.searchsorted(ends, np.minimum(starts + self.longest, text_end), side="right") - first
        count = np.maximum(count, 0)
        start = np.repeat(starts, count)
        size = ends[np.arange(len(start)) - np.repeat(np.cumsum(count) - count - first, count)] - start
        fits = self.near[size]
        stretches = _Stretches(codes, start[fits], size[fits])
        found = [np.zeros((3, 0), np.uint64)]
        for keys in stretches.keys():
            likely = np.flatnonzero(self.filled[_slots(keys)])
            low = np.searchsorted(self.keys, keys[likely])
            many = np.searchsorted(self.keys, keys[likely], side="right") - low
            at = np.repeat(likely, many)
            owner = np.arange(len(at)) + np.repeat(low - np.cumsum(many) + many, many)
            found.append(np.stack((
                stretches.start[at].astype(np.uint64), stretches.size[at].astype(np.uint64), self.owners[owner])))
        start, size, name = np.unique(np.concatenate(found, axis=1), axis=1)
        cuts = np.searchsorted(start, edges.astype(np.uint64))
        place = start.astype(np.int64) - np.repeat(edges[:-1], np.diff(cuts))
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(place, pa.int32()), pa.array(size.astype(np.int32)), pa.array(name.view(np.int64))],
            ["place", "size", "name_hash"]))


@lru_cache(maxsize=2)
def _index(names: tuple[str, ...]) -> NearNameIndex:
    return NearNameIndex(list(names))


def near_names_within(names: DataFrame, name: str, text: Column) -> Column:
    """Stretches of whole words in ``text`` that may be one of ``names`` with one character changed.

    Each has its ``place`` from 0, its ``size`` and the ``name_hash``.  The names are sent to
    every task.
    """
    listed = names.select(name).distinct().toArrow().column(0).to_pylist()
    shared = names.sparkSession.sparkContext.broadcast(tuple(listed))

    @F.arrow_udf("array<struct<place: int, size: int, name_hash: long>>")
    def find(texts: pa.Array, words: pa.Array) -> pa.Array:
        index = _index(shared.value)
        return pa.concat_arrays([
            index.find(_decoded(texts.slice(at, _ROWS)), _decoded(words.slice(at, _ROWS)))
            for at in range(0, max(1, len(texts)), _ROWS)])

    words = F.regexp_replace(text, WORD_CHARACTER.replace("[", "[^", 1), " ")
    return find(text.cast("binary"), words.cast("binary"))
