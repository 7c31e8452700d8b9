"""Find benchmark passages in training texts, and remove them.

Both sides are cut into lower-cased words.  Every run of 13 words of a benchmark
item, or the whole item where it is shorter, goes into a hash table sent to the
tasks; each document's word windows are looked up there and compared in full.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import free_name, plain_words, stored

WINDOW_WORDS = 13
# Benchmark text that one pass over the documents looks for; more is searched in further passes.
# Its index takes about 48 times as much memory in every Python worker.
BYTES_PER_PASS = 8_000_000

_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_HITS = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])
_HITS_DDL = "n_words long, spans array<struct<first long, last long>>, items array<string>"


class PassageIndex:
    """Word windows of benchmark items and the items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set]] = {}
        for item_id, text in items:
            words = plain_words(text)
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32)
            width = min(window, len(ids))
            known = self.windows.setdefault(width, {})
            for start in range(len(ids) - width + 1):
                known.setdefault(ids[start:start + width].tobytes(), set()).add(item_id)

    def find(self, text: str | None) -> tuple[int, np.ndarray, set]:
        """Word count, marks of the words inside any found window, and the items found."""
        words = plain_words(text)
        number = self.numbers.get
        ids = np.array([number(w, 0) for w in words], np.int32)
        known = np.concatenate(([0], np.cumsum(ids != 0)))
        change = np.zeros(len(words) + 1, np.int64)
        items: set = set()
        for width, windows in self.windows.items():
            for start in np.flatnonzero(known[width:] - known[:-width] == width).tolist():
                owners = windows.get(ids[start:start + width].tobytes())
                if owners:
                    items |= owners
                    change[start] += 1
                    change[start + width] -= 1
        return len(words), np.cumsum(change[:-1]) > 0, items


def _spans(marks: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marks.astype(np.int8), [0]))))
    return [{"first": int(a), "last": int(b) - 1} for a, b in edges.reshape(-1, 2)]


@lru_cache(maxsize=1)
def _index(items: tuple) -> PassageIndex:
    return PassageIndex(list(items))


def _search(items: tuple, spark):
    """Column function that adds the hits of ``items`` to those already found."""
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(_HITS_DDL)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        index, out = _index(shared.value), []
        for text, old in zip(texts.to_pylist(), before.to_pylist(), strict=True):
            n_words, marks, found = index.find(text)
            for span in (old or {}).get("spans") or []:
                marks[span["first"]:span["last"] + 1] = True
            found = {i for i in found if i is not None} | {*((old or {}).get("items") or [])}
            out.append({"n_words": n_words, "spans": _spans(marks), "items": sorted(found)})
        return pa.array(out, _HITS)

    return search


def with_passages(docs: DataFrame, benchmark: DataFrame, column: str,
                  bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """``docs`` with a struct ``column`` of word count, found word spans and item ids.

    The benchmark is measured first.  What exceeds one pass is searched in further
    passes over the documents, so no task holds more than ``bytes_per_pass`` of it.
    An item without an id marks words but cannot be named.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    passes = max(1, -(-size // bytes_per_pass))
    docs = docs.withColumn(column, F.lit(None).cast(f"struct<{_HITS_DDL.replace(' long', ':long').replace(' array', ':array')}>"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        rows = tuple((r.item, r.text) for r in part.collect())
        docs = docs.withColumn(column, _search(rows, spark)(F.col("text").cast("string"), F.col(column)))
        if k + 1 < passes:
            docs = stored(docs, "passages")
    return docs


def _hit_words(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def _contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame,
                         bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Benchmark passages per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns, per
    row: ``n_words``; ``n_hit``, words inside a found window; ``n_items`` and
    ``items_sha256``, the number of items found and the digest of their sorted,
    comma-joined ids; ``contaminated``, whether hits make up a twentieth of the words
    or more; and ``spans``, the runs of hit words.  Null and empty texts have no words.
    """
    found = F.col("found")
    return with_passages(docs.select("doc_id", "text"), benchmark, "found", bytes_per_pass).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        _hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        found["spans"].alias("spans"),
    ).withColumn("contaminated", _contaminated(F.col("n_hit"), F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all columns are kept, other rows unchanged.

    Null and empty texts hold no passage, so they stay.
    """
    column = free_name(docs, "found")
    found = F.col(column)
    return with_passages(docs, benchmark, column).where(
        ~_contaminated(_hit_words(found), found["n_words"])).drop(column)
