"""Near-duplicate documents by SimHash, found through per-segment bit counts.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles.  Fingerprints are mapped to the number of set bits in each of
32 two-bit segments.  Flipping one bit moves one count by one, so the Manhattan
distance of two count vectors never exceeds the bit distance of the fingerprints.
A range join on a grid of these counts therefore misses no pair within the allowed
distance, and every pair it brings together is checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medgraph.llm.blocks import comparison_units, spanning_labels, whole_units
from medgraph.llm.common import in_slices, spaced_words, stored, with_row_key
from medgraph.llm.components import connected_components

# Segments whose counts may differ by up to 2 in sum; the other 15 by up to 1.
_WIDE_SEGMENTS = 17
MAX_DISTANCE = 4


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 without words."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1:].tolist(), strict=True)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for begin in range(0, len(rows), 65536):
        votes += np.unpackbits(rows[begin:begin + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, print`` (the fingerprint's bits as a signed long) of every document."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "print"])

    return texts.mapInArrow(run, T.StructType([texts.schema["doc_id"], T.StructField("print", T.LongType())]))


def _grid_cells() -> Column:
    """Cells a fingerprint is filed under.

    Two fingerprints at most four bits apart differ by at most 2 over the wide
    segments or by at most 1 over the rest.  In the first case their counts have a
    common neighbour one step from both; in the second one of them is the other or
    one step above it.
    """
    narrow = 64 - 2 * _WIDE_SEGMENTS
    even = 0x5555555555555555

    def counted(bits: Column) -> Column:
        return bits.bitwiseAND(F.lit(even)) + F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(even))

    wide_part = counted(F.shiftrightunsigned("print", narrow))
    rest = counted(F.col("print").bitwiseAND(F.lit((1 << narrow) - 1)))

    def steps(part: Column, segments: int, tag: int, both_ways: bool) -> list[Column]:
        cells = [part * 2 + tag]
        for k in range(segments):
            count = F.shiftright(part, 2 * k).bitwiseAND(F.lit(3))
            cells.append(F.when(count < 2, (part + (1 << 2 * k)) * 2 + tag))
            if both_ways:
                cells.append(F.when(count > 0, (part - (1 << 2 * k)) * 2 + tag))
        return cells

    return F.array_compact(F.array(
        *steps(wide_part, _WIDE_SEGMENTS, 0, True), *steps(rest, 32 - _WIDE_SEGMENTS, 1, False)))


def _near_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join up the fingerprints of each unit lying within the distance."""
    for table, unit in whole_units(batches):
        bits = table.column("print").to_numpy()
        block = table.column("block").to_numpy()
        across = table.column("low").to_numpy() != table.column("high").to_numpy()
        left, right, step = [], [], 1
        first = np.arange(len(bits))
        while True:
            first = first[first + step < len(bits)]
            first = first[unit[first + step] == unit[first]]
            if not len(first):
                break
            second = first + step
            near = np.bitwise_count((bits[first] ^ bits[second]).view(np.uint64)) <= MAX_DISTANCE
            near &= ~across[first] | (block[first] != block[second])
            left.append(first[near])
            right.append(second[near])
            step += 1
        if left:
            label = spanning_labels(len(bits), np.concatenate(left), np.concatenate(right))
            moved = np.flatnonzero(label != np.arange(len(bits)))
            yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[label[moved]])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most four bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest document id of the group.  Equal fingerprints are grouped before any
    comparison, so thousands of copies cost as much as one text.  Null and empty
    texts have fingerprint 0 and link like any other; rows with a null id take part
    and come back with a null id; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(distinct, "distinct-fingerprints")
    filed = distinct.select("print", F.explode(_grid_cells()).alias("cell"))
    links = comparison_units(filed, "print").select("cell", "low", "high", "block", "print").mapInArrow(
        _near_links, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "print")
    members = distinct.join(groups, "print", "left").withColumn("group", F.coalesce("component", "print"))
    first = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = members.join(first, "group").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group stays, the first in the order of files.

    All columns are kept.  Rows are told apart by their place, so of repeated rows one
    stays, and null or shared ids make no difference.  Texts without words, null and
    empty ones included, are copies of each other.
    """
    rows, key = with_row_key(docs)
    groups = near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text"), shingle_words)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copied_row"))
    return rows.join(copies, F.col(key) == F.col("copied_row"), "left_anti").drop(key)
