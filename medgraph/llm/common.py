"""Pieces shared by the text operators: written stages, word splitting, chunk caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.session import work_dir

# Bytes of ASCII letters are lower-cased; every other ASCII byte but a digit ends a word.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows then starts from files that outlive any executor, and an
    expensive step runs once however often its result is used.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a key of its own for every row, and that key's column.

    Ids can be missing or repeated; decisions on single rows go by this key.  It is the
    row's file and place in it, the same whenever the row is read.  Anything but a table of
    Parquet files is written to some first.
    """
    key = free_name(df, "row_key")
    if df._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            return df.withColumn(key, F.struct("_metadata.file_path", "_metadata.row_index")), key
        except AnalysisException:  # rows that come from no such file
            pass
    return with_row_key(stored(df, "keyed-rows"))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, ASCII letters lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().split()


def document_remainder(column: str, modulus: int):
    """Stable fold number of a row: CRC-32 of the key written as text, modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that long texts do not pile up in a worker."""
    StageMemory.forget_earlier()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class StageMemory:
    """Something a worker process remembers for as long as the tasks of one stage use it.

    Spark keeps worker processes for later stages, where what earlier ones remembered
    would only take up memory.  Subclasses call `use` and can `clear` themselves.
    """

    _all: WeakSet = WeakSet()
    stage: int | None = None

    @staticmethod
    def _current() -> int | None:
        context = TaskContext.get()
        return context.stageId() if context else None

    @classmethod
    def forget_earlier(cls) -> None:
        """Clear whatever the running stage has not used."""
        stage = cls._current()
        for held in list(cls._all):
            if held.stage != stage:
                held.clear()
                cls._all.discard(held)

    def use(self) -> None:
        stage = self._current()
        if self not in self._all or self.stage != stage:
            self.stage = stage
            self._all.add(self)
            self.forget_earlier()

    def clear(self) -> None:
        raise NotImplementedError


class ChunkCache(StageMemory):
    """Remembers a value per text chunk within one worker process.

    Running text repeats most of its words, so costly per-word work is done for
    unseen ones only.  ``compute`` maps a list of chunks to their values, none of
    them None.  About ``limit`` entries are held at most; those not asked for lately are
    forgotten first.  Results never depend on that.
    """

    def __init__(self, compute: Callable[[list], list], limit: int = 500_000):
        self.compute = compute
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.known: dict = {}
        self.older: dict = {}

    def lookup(self, documents: list[list]) -> list[list]:
        """Values of each document's chunks, in order."""
        self.use()
        get = self.known.get
        found = [list(map(get, chunks)) for chunks in documents]
        open_rows = [k for k, values in enumerate(found) if None in values]
        if open_rows:
            missing = {
                chunk for k in open_rows
                for chunk, value in zip(documents[k], found[k], strict=True) if value is None
            }
            fresh = {chunk: self.older[chunk] for chunk in missing if chunk in self.older}
            unseen = list(missing.difference(fresh))
            fresh.update(zip(unseen, self.compute(unseen), strict=True))
            for k in open_rows:
                found[k] = [
                    fresh[chunk] if value is None else value
                    for chunk, value in zip(documents[k], found[k], strict=True)
                ]
            if len(self.known) + len(fresh) > self.limit // 2:
                self.known, self.older = {}, self.known
            self.known.update(fresh)
        return found


@lru_cache(maxsize=4)
def word_id_cache(model: bytes) -> ChunkCache:
    """Ids of white-space-separated chunks under a ``tokenizers`` file that drops white space.

    Values are little-endian 32-bit ids.  Chunks are encoded many at a time, kept
    apart by a control character; a chunk that holds it is encoded on its own.
    """
    # Spark runs a task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    mark = "\x01"
    (mark_id,) = tokenizer.encode(mark, add_special_tokens=False).ids

    def one(chunk: str) -> bytes:
        return np.array(tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def compute(chunks: list[str]) -> list[bytes]:
        odd = {k: one(c) for k, c in enumerate(chunks) if not c.isprintable()}
        plain = ["" if k in odd else c for k, c in enumerate(chunks)]
        joined = [f" {mark} ".join(plain[start:start + 100]) for start in range(0, len(plain), 100)]
        out = []
        for found in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            data, begin = ids.tobytes(), 0
            for end in [*np.flatnonzero(ids == mark_id).tolist(), len(ids)]:
                out.append(odd.get(len(out), data[4 * begin:4 * end]))
                begin = end + 1
        return out

    return ChunkCache(compute)


def read_model_file(path: str) -> bytes:
    """A tokenizer file, read on the driver and sent to the tasks, which need no copy of it."""
    with open(path, "rb") as file:
        return file.read()


def vocabulary_size(model: bytes) -> int:
    """Number of ids a ``tokenizers`` file gives out, special ones included."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_buffer(model).get_vocab().values()) + 1
