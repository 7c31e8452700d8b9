"""Near-duplicate vectors by counting collisions on many sorted projections.

Each vector is projected onto many random directions.  Near vectors land close
together on every one; unrelated vectors meet mostly in the crowded middle, which
says nothing.  So a projection's sorted values are kept only beyond `TAIL` standard
deviations at either end.  There, a window centred on a vector holds few strangers,
and two vectors sharing enough windows are likely to be near.  The count that is
enough follows from the wanted similarity and recall; pairs that reach it are
compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb, erf, exp, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.llm.blocks import comparison_units, spanning_labels, whole_units
from medgraph.llm.common import in_slices, stored
from medgraph.llm.components import connected_components

DIRECTIONS = 6144
TAIL = 3.0
# Half-width of a window, in standard deviations of the difference of two vectors at the limit.
WINDOW = 3.0
RECALL = 0.995
SEED = 11


def shared_window_chance(similarity: float) -> float:
    """Chance that two unit vectors of a given cosine share a window at one end of a projection."""
    spread = sqrt(max(1e-12, 1 - similarity**2))
    reach = WINDOW * sqrt(2 - 2 * similarity)
    cdf = lambda z: 0.5 * (1 + erf(z / sqrt(2)))
    step, total = 0.002, 0.0
    for k in range(int(6 / step)):
        x = TAIL + (k + 0.5) * step
        low, high = max(TAIL, x - reach), x + reach
        inside = cdf((high - similarity * x) / spread) - cdf((low - similarity * x) / spread)
        total += step * exp(-x * x / 2) / sqrt(2 * pi) * inside
    return total


def needed_collisions(similarity: float, recall: float = RECALL) -> int:
    """Largest collision count that a pair at ``similarity`` reaches with probability ``recall``."""
    chance, ends = shared_window_chance(similarity), 2 * DIRECTIONS
    below, count = 0.0, 0
    while True:
        below += comb(ends, count) * chance**count * (1 - chance) ** (ends - count)
        if below > 1 - recall:
            if count == 0:
                raise ValueError(f"{DIRECTIONS} directions cannot reach recall {recall} at {similarity}")
            return count
        count += 1


def _projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ends at which each vector lies, one row per end, every row with all of them."""
    directions: dict[int, np.ndarray] = {}
    for batch in in_slices(batches, 2048):
        table = batch.to_pydict()
        for size in {len(v) for v in table["vector"]}:
            rows = [k for k, v in enumerate(table["vector"]) if len(v) == size]
            vectors = np.array([table["vector"][k] for k in rows], np.float64)
            if size not in directions:
                directions[size] = np.random.default_rng([SEED, size]).standard_normal((size, DIRECTIONS))
            values = vectors @ directions[size]
            row, end = np.nonzero(np.concatenate((values >= TAIL, values <= -TAIL), axis=1))
            value = np.abs(values[row, end % DIRECTIONS]).astype(np.float32)
            cuts = np.searchsorted(row, np.arange(len(rows) + 1))
            out = []
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                ends, reached = end[a:b].astype(np.int32).tolist(), value[a:b].tolist()
                out += [(size << 32 | e, table["vec_id"][rows[k]], table["copies"][rows[k]], ends, reached,
                         table["vector"][rows[k]]) for e in ends]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _FILED.values(), strict=True)], list(_FILED))


_FILED = {
    "cell": pa.int64(), "vec_id": pa.int64(), "copies": pa.int64(),
    "ends": pa.list_(pa.int32()), "reached": pa.list_(pa.float32()), "vector": pa.list_(pa.float64()),
}


def _unit_links(cell, ends, reached, vectors, may_meet, similarity, needed) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of near vectors that meet at this end of a projection first."""
    sizes = np.array([len(e) for e in ends])
    row = np.repeat(np.arange(len(ends)), sizes)
    column, place = np.unique(np.concatenate(ends), return_inverse=True)
    shared = np.bincount(place) > 1
    slot = np.cumsum(shared) - 1
    keep = shared[place]
    filed = np.zeros((len(ends), int(shared.sum())), np.float32)
    filed[row[keep], slot[place[keep]]] = np.concatenate(reached)[keep]
    here = filed > 0
    marks = here.astype(np.float32)
    earlier = marks[:, : int(shared[: np.searchsorted(column, cell & 0xFFFFFFFF)].sum())]
    left, right = np.nonzero(np.triu((marks @ marks.T >= needed) & (earlier @ earlier.T == 0) & may_meet, 1))
    reach = WINDOW * sqrt(2 - 2 * similarity)
    near = np.zeros(len(left), bool)
    for a in range(0, len(left), 4096):
        i, j = left[a:a + 4096], right[a:a + 4096]
        windows = (np.abs(filed[i] - filed[j]) <= reach) & here[i] & here[j]
        enough = windows.sum(axis=1) >= needed
        near[a:a + 4096][enough] = np.einsum("ij,ij->i", vectors[i[enough]], vectors[j[enough]]) >= similarity
    return left[near], right[near]


def _links(similarity: float, needed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per vector: how many others it links to here, and one it is joined up with."""
        for table, unit in whole_units(batches):
            cuts = np.flatnonzero(np.diff(np.concatenate(([-1], unit, [-1]))))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = table.slice(a, b - a).combine_chunks()
                block = part.column("block").to_numpy()
                across = part.column("low")[0] != part.column("high")[0]
                left, right = _unit_links(
                    part.column("cell")[0].as_py(),
                    part.column("ends").to_pylist(), part.column("reached").to_pylist(),
                    np.array(part.column("vector").to_pylist()),
                    block[:, None] != block if across else True, similarity, needed)
                if len(left):
                    ids, copies = part.column("vec_id").to_numpy(), part.column("copies").to_numpy()
                    others = np.bincount(left, copies[right], b - a) + np.bincount(right, copies[left], b - a)
                    found = np.flatnonzero(others)
                    joined = ids[spanning_labels(b - a, left, right)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[found]), pa.array(others[found].astype(np.int64)), pa.array(joined[found])],
                        ["vec_id", "others", "joined"])

    return run


def near_vectors(embeddings: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Link vectors whose cosine reaches ``similarity`` and group what is linked.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored.  Returns one row per vector: ``n_links``, other vectors linked
    directly; ``component_id``, the smallest id reachable; ``kept``, whether that is its
    own.  No pair below the limit is linked; one exactly at it is found with
    probability `RECALL`, nearer ones more surely, equal ones always.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing, and vectors of different lengths never meet.  Copies are merged first and
    counted, so they add no comparisons.  A row with a null id comes back without a
    component and takes no part.
    """
    vector = F.col("embedding").cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    largest = F.array_max(F.transform(vector, F.abs))
    sound = F.coalesce(F.col("vec_id").isNotNull() & ~odd & (largest > 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"), largest.alias("largest"),
                             sound.alias("sound"))
    # Scaling by the largest part first keeps very long and very short vectors from overflowing.
    scaled = rows.where("sound").select("vec_id", F.transform("vector", lambda x: x / F.col("largest")).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = stored(
        scaled.withColumn("norm", norm).select("vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector")),
        "vectors")
    distinct = stored(usable.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    schema = ("cell long, vec_id long, copies long, ends array<int>, reached array<float>, vector array<double>")
    filed = distinct.select("vec_id", "copies", "vector").mapInArrow(_projected, schema)
    units = comparison_units(stored(filed, "projections"), "vec_id")
    found = stored(units.mapInArrow(
        _links(similarity, needed_collisions(similarity)), "vec_id long, others long, joined long"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    linked = found.groupBy("vec_id").agg(F.sum("others").alias("others"))
    per_vector = distinct.join(linked, "vec_id", "left").join(
        groups.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
             F.coalesce("component", "vec_id").alias("component_id"))
    members = usable.join(per_vector, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
