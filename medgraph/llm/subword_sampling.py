"""Sample distinct segmentations of texts into sentencepiece pieces, and decode them.

All ways to cut a text into pieces form a lattice.  A piece weighs the less the
later it entered the vocabulary, and a segmentation is as likely as its pieces
weigh together.  Giving every segmentation a Gumbel-perturbed log-probability and
taking the largest ones samples without replacement.  They are found by best-first
search: a set of segmentations that share a beginning is ranked by its exact
perturbed maximum, known from the set's total probability, so only the winners are
ever written out.  Random numbers are hashes of the row's key, so a row gets the
same segmentations wherever and whenever it is processed.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import StageMemory, in_slices, read_model_file

SAMPLES = 2
# Added to a piece's rank in the vocabulary, so that the first few do not dominate.
RANK_OFFSET = 50.0
_WORDS = re.compile("▁*[^▁]*")


_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _codes(text: str) -> np.ndarray:
    """Code points; lone surrogates become question marks."""
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


def _running_sums(codes: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` characters from each place."""
    running = np.zeros(len(place), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(length):
            running = (running + codes[place + k] + np.uint64(1)) * _FACTOR
    return running


def _append(array: np.ndarray, used: int, values: np.ndarray) -> np.ndarray:
    if used + len(values) > len(array):
        array = np.concatenate((array[:used], np.zeros(used + 2 * len(values), array.dtype)))
    array[used:used + len(values)] = values
    return array


class Lattices(StageMemory):
    """Piece lattices of words, each built once, in arrays that many walks can share.

    A state is a place in a word.  Its edges are stored in a row, with the summed
    probability up to each; an edge leads to a later state or, as -1, out of the word.
    """

    def __init__(self, model: bytes, limit: int = 150_000):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        names = [processor.id_to_piece(k) for k in range(size)]
        self.bytes_ids = {int(n[3:5], 16): k for k, n in enumerate(names) if processor.is_byte(k)}
        plain = [k for k in range(size) if not (processor.is_byte(k) or processor.is_control(k) or processor.is_unknown(k))]
        self.pieces = {names[k]: (k, -math.log(RANK_OFFSET - processor.get_score(k))) for k in plain}
        if any(re.search("[^▁]▁", p) for p in self.pieces):
            raise ValueError("this model has pieces that reach across words")
        self.texts = [names[k].replace("▁", " ").encode() for k in range(size)]
        for value, k in self.bytes_ids.items():
            self.texts[k] = bytes([value])
        self.ascii_ids = np.array([self.bytes_ids[b] for b in range(128)])
        self.rare = min(w for _, w in self.pieces.values())
        self.longest = max(map(len, self.pieces))
        sums = np.array([int(_running_sums(_codes(p), np.zeros(1, np.int64), len(p))[0]) for p in self.pieces], np.uint64)
        order = np.argsort(sums)
        self.sums = sums[order]
        self.sum_ids = np.array([k for k, _ in self.pieces.values()], np.int32)[order]
        self.sum_weights = np.array([w for _, w in self.pieces.values()])[order]
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[self.sums >> np.uint64(43)] = True
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.starts: dict[str, int] = {}
        self.n_states = self.n_edges = 0
        self.first = np.zeros(1 << 16, np.int32)
        self.summed = np.zeros(1 << 18, np.float32)
        self.chance = np.zeros(1 << 18, np.float32)
        self.others = np.zeros(1 << 18, np.float32)
        self.leads = np.zeros(1 << 18, np.int32)
        self.piece = np.zeros(1 << 18, np.int32)

    def _edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that fits somewhere: its place, length, id and weight."""
        place = np.arange(len(codes))
        running = np.zeros(len(codes), np.uint64)
        found = []
        for length in range(1, self.longest + 1):
            fits = place + length <= ends[place]
            place = place[fits]
            if not len(place):
                break
            with np.errstate(over="ignore"):
                running = (running[fits] + codes[place + length - 1] + np.uint64(1)) * _FACTOR
            likely = np.flatnonzero(self.maybe[running >> np.uint64(43)])
            at = np.searchsorted(self.sums, running[likely]).clip(0, len(self.sums) - 1)
            right = self.sums[at] == running[likely]
            likely, at = likely[right], at[right]
            found.append((place[likely], np.full(len(at), length), self.sum_ids[at], self.sum_weights[at]))
            if length == 1:  # a character outside the vocabulary is written as its bytes
                odd = np.setdiff1d(place, place[likely], assume_unique=True)
                size = 1 + (codes[odd] > 0x7F) + (codes[odd] > 0x7FF) + (codes[odd] > 0xFFFF)
                ids = np.where(size > 1, -codes[odd].astype(np.int64) - 1, self.ascii_ids[codes[odd] & np.uint64(0x7F)])
                found.append((odd, np.ones(len(odd), np.int64), ids, self.rare * size))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def _add(self, words: list[str]) -> None:
        """Append the states and edges of new words, all worked out together."""
        codes = _codes("".join(words))
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        end_of = np.repeat(ends, sizes)
        place, length, piece, weight = self._edges(codes, end_of)
        # Total log-weight of all ways from a place to its word's end, from the ends backwards.
        left = end_of[place] - place
        order = np.argsort(left * len(codes) + place)
        place, length, piece, weight, left = (x[order] for x in (place, length, piece, weight, left))
        total = np.zeros(len(codes) + 1)
        reached = np.empty(len(place))
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(left)) + 1, [len(left)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            here = place[a:b]
            reached[a:b] = weight[a:b] + np.where(length[a:b] == left[a], 0.0, total[here + length[a:b]])
            new = np.concatenate(([0], np.flatnonzero(np.diff(here)) + 1))
            total[here[new]] = np.logaddexp.reduceat(reached[a:b], new)
        chance = reached - total[place]
        # Long pieces first: they tend to be the likely ones, which shortens the search for an edge.
        order = np.argsort(place * (self.longest + 1) - length)
        place, length, piece, chance = (x[order] for x in (place, length, piece, chance))
        first = np.searchsorted(place, np.arange(len(codes)))
        each = np.exp(chance)
        # What all other edges of a state weigh together.  Beside an edge that takes nearly
        # everything they are summed up, as little would be left of 1 minus its chance.
        main = each > 0.5
        beside = np.add.reduceat(np.where(main, 0.0, each), first)[place]
        with np.errstate(divide="ignore"):
            others = np.log(np.where(main, beside, 1.0 - each))
        chances = np.cumsum(each)
        summed = chances - np.concatenate(([0.0], chances))[first[place]]
        summed[np.append(first[1:], len(place)) - 1] = 2.0  # the last edge takes any draw
        leads = np.where(place + length < end_of[place], place + length + self.n_states, -1)
        self.starts.update(zip(words, (starts + self.n_states).tolist(), strict=True))
        self.first = _append(self.first, self.n_states, first + self.n_edges)
        for name, values in (("summed", summed), ("chance", chance), ("others", others), ("leads", leads), ("piece", piece)):
            setattr(self, name, _append(getattr(self, name), self.n_edges, values))
        self.n_states += len(codes)
        self.n_edges += len(place)

    def states(self, documents: list[list[str]]) -> list[np.ndarray]:
        """First state of every word, per document."""
        self.use()
        if len(self.starts) > self.limit:
            self.clear()
        new = list(set().union(*documents).difference(self.starts))
        if new:
            self._add(new)
        return [np.array(list(map(self.starts.__getitem__, words)), np.int64) for words in documents]

    def edges_of(self, edge: int) -> range:
        """All edges of the state that an edge leaves."""
        state = int(np.searchsorted(self.first[:self.n_states], np.int32(edge), side="right")) - 1
        return range(int(self.first[state]), int(self.first[state + 1]) if state + 1 < self.n_states else self.n_edges)

    def edge_ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids along edges; a character outside the vocabulary becomes its bytes."""
        ids = self.piece[edges]
        if ids.min(initial=0) >= 0:
            return ids
        return np.array([k for i in ids.tolist() for k in (
            [i] if i >= 0 else [self.bytes_ids[b] for b in chr(-i - 1).encode("utf-8", "replace")])], np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; exact for ids made by `sample`."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def lattices(model: bytes) -> Lattices:
    return Lattices(model)


def _uniform(seed: np.ndarray | int, *parts) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the seed and the parts."""
    x = np.asarray(seed, np.uint64)
    with np.errstate(over="ignore"):
        for part in parts:
            x = (x ^ np.asarray(part, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            x ^= x >> np.uint64(32)
    # 23 bits and a half step fit a 32-bit float exactly, so none is rounded up to 1.
    return ((x >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)


def _walk(own: Lattices, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Random edges from each state to the end of its word: all edges in order, and where each walk starts."""
    first, summed, leads = own.first, own.summed, own.leads
    alive = np.flatnonzero(states >= 0)
    state, taken, step = states[alive], [], 0
    length = np.zeros(len(states), np.int64)
    while len(alive):
        edge = first[state].astype(np.int64)
        draw = _uniform(seeds[alive], step)
        late = np.flatnonzero(draw > summed[edge])
        while len(late):
            edge[late] += 1
            late = late[draw[late] > summed[edge[late]]]
        taken.append((alive, edge))
        length[alive] += 1
        state = leads[edge]
        on = state >= 0
        alive, state, step = alive[on], state[on], step + 1
    begin = np.concatenate(([0], np.cumsum(length)))
    edges = np.empty(begin[-1], np.int64)
    for step, (walk, edge) in enumerate(taken):
        edges[begin[walk] + step] = edge
    return edges, begin


def _words(text: str | None) -> list[str]:
    return _WORDS.findall("▁" + text.replace(" ", "▁"))[:-1] if text else []


def _below(limit: float, mass: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Gumbel maxima of sets with the given log-masses, all known to lie below ``limit``."""
    with np.errstate(over="ignore", divide="ignore"):
        return -np.log(np.exp(-limit) - np.log(draw) * np.exp(-mass))


def sample(texts: list[str | None], keys: list[int], model: bytes, count: int = SAMPLES) -> list[list[dict]]:
    """Up to ``count`` distinct segmentations per text, the likeliest draw first.

    Each has ``ids``, ``log_prob`` and ``log_inclusion``, the log of the chance that it
    is among the draws given the value that the next one reached.  A text with fewer
    segmentations gives them all.
    """
    own = lattices(model)
    documents = [_words(t) for t in texts]
    starts = own.states(documents)
    seeds = np.array([zlib.crc32(str(k).encode()) for k in keys], np.uint64)
    sizes = np.array([len(s) for s in starts])
    word_seeds = _uniform_seeds(np.repeat(seeds, sizes), np.concatenate([np.arange(n) for n in sizes] or [np.zeros(0)]))
    ends = np.cumsum(sizes)
    draws = [_walk(own, np.concatenate(starts), word_seeds ^ np.uint64(k + 1)) for k in range(count)] if ends[-1:].sum() else []
    return [
        _distinct(own, s, int(seed), [(d[0], d[1][e - len(s):e + 1]) for d in draws], word_seeds[e - len(s):e], count)
        if len(s) else [{"ids": np.zeros(0, np.int32), "log_prob": 0.0, "log_inclusion": 0.0}]
        for s, seed, e in zip(starts, seeds, ends, strict=True)
    ]


def _uniform_seeds(seed: np.ndarray, part: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (seed * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ x >> np.uint64(32)


def _distinct(own: Lattices, states: np.ndarray, seed: int, draws: list, word_seeds: np.ndarray, count: int) -> list[dict]:
    """Best-first search over the segmentations of one text."""
    chance = own.chance
    value = -math.log(-math.log(float(_uniform(seed, 7))))
    found: list[dict] = []
    # Sets of segmentations that leave a found one at some step: the path, where its words
    # begin, the maxima per step, and edges already ruled out at one of them.
    open_sets: list[tuple[np.ndarray, np.ndarray, np.ndarray, dict]] = []
    path, from_step, banned = draws[0][0][draws[0][1][0]:draws[0][1][-1]], 0, set()
    words = draws[0][1] - draws[0][1][0]
    while True:
        steps = chance[path].astype(np.float64)
        found.append({"path": path, "log_prob": float(steps.sum())})
        # A set this much less likely than the whole would win once in 10^26 texts.
        ahead = np.cumsum(steps) - steps
        ahead = ahead[:max(from_step + 1, int(np.searchsorted(-ahead, 60.0)))]
        mass = ahead + own.others[path[:len(ahead)]]
        if banned and from_step < len(ahead):
            here = int(path[from_step])
            free = [math.exp(chance[e]) for e in own.edges_of(here) if e != here and e not in banned]
            mass[from_step] = ahead[from_step] + math.log(sum(free)) if free else -math.inf
        mass[:from_step] = -np.inf
        maxima = _below(value, mass, _uniform(seed, 8 + len(found), np.arange(len(mass))))
        taken = [{int(e)} for e in path[from_step:from_step + 1]]
        open_sets.append((path, words, maxima, {from_step: banned | taken[0]}))
        best = max(range(len(open_sets)), key=lambda k: open_sets[k][2].max())
        value = float(open_sets[best][2].max())
        if value == -math.inf or len(found) == count:
            break
        # Leave the path at the winning step by another edge, then walk on at random.
        old, old_words, maxima, bans = open_sets[best]
        from_step = int(maxima.argmax())
        maxima[from_step] = -np.inf
        banned = bans.get(from_step, {int(old[from_step])})
        options = [e for e in own.edges_of(int(old[from_step])) if e not in banned]
        weights = np.cumsum(np.exp(chance[options].astype(np.float64)))
        turn = options[int(np.searchsorted(weights, float(_uniform(seed, 99, len(found))) * weights[-1]).clip(0, len(options) - 1))]
        here = int(np.searchsorted(old_words, from_step, side="right")) - 1
        tail, _ = _walk(own, own.leads[turn:turn + 1].astype(np.int64), word_seeds[here:here + 1] ^ np.uint64(1000 + len(found)))
        edges, begin = draws[len(found)]
        path = np.concatenate((old[:from_step], [turn], tail, edges[begin[here + 1]:begin[-1]]))
        words = np.concatenate((old_words[:here + 1], begin[here + 1:] - begin[here + 1] + from_step + 1 + len(tail)))
    for one in found:
        gap = one["log_prob"] - value
        one["log_inclusion"] = 0.0 if gap > 30 else gap if gap < -30 else math.log(-math.expm1(-math.exp(gap)))
        one["ids"] = own.edge_ids(one.pop("path"))
    return found


def sample_segmentations(docs: DataFrame, model_path: str, count: int = SAMPLES, with_ids: bool = True) -> DataFrame:
    """Sampled segmentations of every text, one row each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``; ``sample``, from 0; ``n_tokens``; ``log_prob`` and ``log_inclusion``, see
    `sample`; ``exact``, whether decoding gives the text back; ``ids_crc32``; and ``ids``
    unless left out.  Null and empty texts have one segmentation, without pieces.
    Repeated ids draw alike; a null id is a key like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model_file(model_path))
    schema = ("doc_id long, sample int, n_tokens long, log_prob double, log_inclusion double, exact boolean, "
              "ids_crc32 long" + ", ids array<int>" * with_ids)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattices(model.value)
        for batch in in_slices(batches, 128):
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, ids = [], []
            for key, text, found in zip(keys, texts, sample(texts, keys, model.value, count), strict=True):
                for k, one in enumerate(found):
                    exact = own.decode(one["ids"].tolist()) == (text or "")
                    rows.append((key, k, len(one["ids"]), one["log_prob"], one["log_inclusion"], exact,
                                 zlib.crc32(one["ids"].astype("<i4"))))
                    ids.append(one["ids"])
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            if with_ids:
                cuts = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                columns.append(pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(ids))))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
