"""Periodic runs of words: stretches in which a phrase repeats back to back.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal), at least ``MIN_WORDS`` long and at least 2 q, that cannot be extended.
Copied menus, looping generators and pasted lists leave such runs.

Periods below ``DIRECT`` are found by comparing each text with itself shifted.  For
longer ones, every scale t = 2, 4, 8, ... covers periods from 4 t up to 8 t with a
*synchronising set*: positions picked by the hashes of the t-word windows around
them, so that equal stretches of 2 t words are picked at equal places.  Two picked
positions with equal contexts at a fitting distance propose that distance as a
period.  A context cannot return within a third of its scale, because windows with
so small a period are never picked; that bounds the pairs.  Where nothing is picked,
the text has a small period that an earlier scale has found; two such regions that
touch can form runs of longer periods, which are proposed from their border.

Every proposal is extended word by word, so hashes only choose what is compared.
Work grows with the length of the texts times its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medgraph.llm.common import in_slices

MIN_WORDS = 12
DIRECT = 8
_TOP = np.uint64(2**64 - 1)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashes, order included."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _stretches(flags: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of true flags with at least ``least`` of them."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    first = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
    size = np.diff(np.append(first, len(at)))
    enough = size >= least
    return at[first[enough]], size[enough]


def _matching(ids: np.ndarray, start: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from each start on (or back) equal the word one period later."""
    count = np.zeros(len(start), np.int64)
    active, width = np.arange(len(start)), 16
    last = len(ids) - 1
    while len(active):
        going = []
        for part in np.array_split(active, len(active) * width // 2_000_000 + 1):
            at = start[part, None] + step * (count[part, None] + np.arange(width))
            later = at + period[part, None]
            same = (ids[at.clip(0, last)] == ids[later.clip(0, last)]) & (at >= 0) & (later <= last)
            whole = same.all(axis=1)
            count[part] += np.where(whole, width, same.argmin(axis=1))
            going.append(part[whole])
        active, width = np.concatenate(going), min(2 * width, 4096)
    return count


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Runs as rows ``start, end, period``, each stretch once with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _inside(runs: np.ndarray, scale: int, n: int) -> np.ndarray:
    """Whether the window of ``scale`` words at each place has a period of a third of it or less."""
    fit = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, fit[:, 0].clip(0, n), 1)
    np.add.at(change, (fit[:, 1] - scale + 1).clip(0, n), -1)
    return np.cumsum(change[:n]) > 0


def _picked(window: np.ndarray, scale: int) -> np.ndarray:
    """Places whose first or last window is the least of the ``scale`` + 1 windows between them."""
    least, width = window, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    ends = (least == window[:len(least)]) | (least == window[scale:])
    return np.flatnonzero(ends & (least != _TOP))


def _equal_contexts(places: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and distance of picked places with equal contexts, 4 to 8 scales apart."""
    bits = np.uint64(int(places[-1]).bit_length() if len(places) else 1)
    key = (context >> bits << bits) | places.astype(np.uint64)
    key.sort()
    at, same = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), key >> bits
    first, ahead, found = np.arange(len(key)), 1, []
    while len(first):
        first = first[first + ahead < len(key)]
        apart = at[first + ahead] - at[first]
        near = (same[first + ahead] == same[first]) & (apart < 8 * scale)
        first, apart = first[near], apart[near]
        found.append((at[first], apart))
        ahead += 1
    start, apart = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found or [((), ())], strict=True))
    fit = apart >= 4 * scale
    start, apart = start[fit], apart[fit]
    # Overlapping contexts at one distance belong to the same run, which its first place gives.
    order = np.lexsort((start, apart))
    start, apart = start[order], apart[order]
    head = np.ones(len(start), bool)
    head[1:] = (apart[1:] != apart[:-1]) | (start[1:] - start[:-1] > 2 * scale)
    return start[head], apart[head]


def _at_borders(runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Proposals around the border of touching regions with one small period."""
    size = runs[:, 1] - runs[:, 0]
    fit = runs[(3 * runs[:, 2] <= scale) & (size >= 4 * scale)]
    fit = fit[np.lexsort((fit[:, 0], fit[:, 2]))]
    start, period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in np.flatnonzero((fit[1:, 2] == fit[:-1, 2]) & (fit[1:, 0] <= fit[:-1, 1])):
        border = fit[k, 1]
        longest = min(8 * scale - 1, border - fit[k, 0], fit[k + 1, 1] - fit[k + 1, 0])
        period.append(np.arange(4 * scale, longest + 1))
        start.append(border - period[-1])
    return np.concatenate(start), np.concatenate(period)


def word_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """All runs of each text, given as word numbers: rows ``start, length, period`` in that order.

    The texts are laid end to end, longest first, with a number of its own between any
    two, which no run can cross; a scale then reads only those long enough for it.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order], np.int64)
    begins = np.cumsum(np.append(1, sizes + 1))
    ids = np.full(begins[-1], -1, np.int64)
    ids[begins - 1] = -1 - np.arange(len(begins))
    for k, begin in zip(order, begins[:-1], strict=True):
        ids[begin:begin + len(texts[k])] = texts[k]

    found = [np.zeros((0, 3), np.int64)]
    for q in range(1, min(DIRECT, len(ids))):
        # Shorter stretches with period 1 or 2 tell later scales what not to pick.
        start, size = _stretches(ids[:-q] == ids[q:], {1: 3, 2: 6}.get(q, max(MIN_WORDS - q, q)))
        found.append(np.stack([start, start + size + q, np.full(len(start), q)], axis=1))
    runs = _smallest_periods(np.concatenate(found))

    window, scale = ids.astype(np.uint64), 1
    window = _mixed(window, window)
    while True:
        window, scale = _mixed(window[:-scale], window[scale:]), 2 * scale
        long_enough = int((sizes >= 8 * scale).sum())
        if not long_enough:
            break
        end = begins[long_enough]
        window = window[:end - scale + 1]
        free = np.where(_inside(runs, scale, len(window)), _TOP, window) if scale > 2 else window
        places = _picked(free, scale)
        context = _mixed(window[places], window[places + scale])
        pairs, borders = _equal_contexts(places, context, scale), _at_borders(runs, scale)
        start, period = (np.concatenate(x) for x in zip(pairs, borders, strict=True))
        if len(start):
            after, before = _matching(ids, start, period, 1), _matching(ids, start - 1, period, -1)
            true = after + before >= period
            new = np.stack([start - before, start + after + period, period], axis=1)[true]
            runs = _smallest_periods(np.concatenate([runs, new]))
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(MIN_WORDS, 2 * runs[:, 2])]
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    parts = np.searchsorted(owner, np.arange(len(texts) + 1))
    out: list = [None] * len(texts)
    for place, k in enumerate(order):
        own = runs[parts[place]:parts[place + 1]]
        own = np.stack([own[:, 0] - begins[place], own[:, 1] - own[:, 0], own[:, 2]], axis=1)
        out[k] = own[np.lexsort((own[:, 2], own[:, 0]))]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(keep)]
    return b" ".join(words)


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every text and the text without its repetitions.

    Returns one row per row of ``docs``: ``key``, ``n_words``, ``runs`` (an array of
    ``start, length, period``, counted in words from 0, by start and then period) and
    ``collapsed``, the words outside of any run's repetitions joined by single spaces.
    Words are runs of characters without ASCII white space.  Null and empty texts have no
    words, no runs and an empty ``collapsed``; repeated rows and null keys are treated
    like any others, and other columns are not read.
    """
    source = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([source.schema[0]]).add("n_words", "long").add("runs", T.ArrayType(run)).add("collapsed", "string")
    kind = pa.struct([(name, pa.int64()) for name in run.names])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 256):
            texts = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            number = {word: k for k, word in enumerate(set().union(*texts))}
            found = word_runs([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts])
            joined = np.concatenate(found)
            runs = pa.StructArray.from_arrays([pa.array(joined[:, c]) for c in range(3)], fields=list(kind))
            offsets = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(words) for words in texts], pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                pa.array([_collapsed(*pair).decode() for pair in zip(texts, found, strict=True)], pa.string()),
            ], names=schema.names)

    return source.mapInArrow(scan, schema)
