"""Compare all rows that share a key, however many there are, in bounded units.

A key held by more rows than fit one unit is cut into blocks, and every two of its
blocks meet in a unit of their own.  No task then sees more than two blocks of a
key at a time, and links found there leave the task as a few rows per member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import stored

UNIT = ("cell", "low", "high")


def comparison_units(rows: DataFrame, member: str, block_rows: int = 1024) -> DataFrame:
    """Deal ``rows`` (with a long ``cell``) out so that a cell's rows meet pairwise.

    Adds ``low``, ``high`` (the two blocks that meet) and ``block`` (the row's own).
    Rows come back partitioned by unit and sorted, ready for `whole_units`.
    """
    crowded = stored(
        rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows), "crowded"
    )
    blocks = F.coalesce(F.ceil(F.col("n") / block_rows), F.lit(1)).cast("int")
    dealt = (
        rows.join(crowded, "cell", "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("n", "blocks", "other")
    )
    return dealt.repartition(*UNIT).sortWithinPartitions(*UNIT)


def whole_units(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold each of their units in full, with every row's unit number.

    Rows whose unit has no other row are left out.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        edge = _starts(pa.Table.from_batches([batch]))
        if held and (len(edge) > 1 or _key(held[-1], -1) != _key(batch, 0)):
            cut = 0 if _key(held[-1], -1) != _key(batch, 0) else int(edge[1])
            yield from _several(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, batch = [], batch.slice(cut)
            edge = _starts(pa.Table.from_batches([batch]))
        if len(edge) > 1:
            yield from _several(pa.Table.from_batches([batch.slice(0, int(edge[-1]))]))
            batch = batch.slice(int(edge[-1]))
        held.append(batch)
    if held:
        yield from _several(pa.Table.from_batches(held))


def _key(batch: pa.RecordBatch, row: int) -> tuple:
    return tuple(batch.column(name)[row].as_py() for name in UNIT)


def _starts(table: pa.Table) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for name in UNIT:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _several(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    starts = _starts(table)
    sizes = np.diff(np.append(starts, table.num_rows))
    keep = np.repeat(sizes > 1, sizes)
    if keep.any():
        yield table.filter(pa.array(keep)), np.repeat(np.arange((sizes > 1).sum()), sizes[sizes > 1])


def spanning_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0..size-1 linked by index pairs, the smallest row index each one reaches."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    while (label[label] != label).any():
        label = label[label]
    return label
