"""Tokenised documents as length-delimited binary records with an offset index.

A shard file is a sequence of records, each framed so that damage is noticed:

    length of the ids in bytes (8 bytes) | checksum of those 8 bytes (4)
    ids (2 or 4 bytes each, as the vocabulary needs) | checksum of the ids (4)

All numbers are little-endian.  A checksum is the CRC-32, rotated and shifted by a
constant so that a record holding checksums itself is still checked soundly.  The
index is a Parquet table that names every record's shard and offset, which lets a
training job read documents in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medgraph.llm.common import in_slices, read_model_file, vocabulary_size, word_id_cache

INDEX_SCHEMA = "doc_id long, shard string, offset long, id_bytes int, n_ids long, ids_before long"
_MASK_DELTA = 0xA282EAD8
# White space to Python, but characters like any other to a tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_CHUNK = re.compile(rf"[\S{_SEPARATORS}]+")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def unframe(data: bytes, offset: int = 0) -> tuple[bytes, int]:
    """Payload of the record at ``offset`` and the offset of the next one."""
    length = data[offset:offset + 8]
    if len(length) < 8 or struct.unpack_from("<I", data, offset + 8)[0] != masked_checksum(length):
        raise ValueError(f"damaged record length at {offset}")
    begin = offset + 12
    end = begin + struct.unpack("<Q", length)[0]
    payload = data[begin:end]
    if len(data) < end + 4 or struct.unpack_from("<I", data, end)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at {offset}")
    return payload, end + 4


def arrow_uri(folder: str) -> str:
    """``folder`` as Arrow names it; Spark's names for S3 carry a letter more."""
    return re.sub("^s3[an]://", "s3://", folder)


def _chunks(text: str) -> list[str]:
    """Split at what the tokenizer takes for white space."""
    return _CHUNK.findall(text) if any(c in text for c in _SEPARATORS) else text.split()


def write_token_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode every text, add ``end_id`` and write records in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text becomes a record of the end id alone; null ids come first; repeated ids keep a
    record each.  Every task writes a shard under a name of its own and the index lists
    finished tasks' shards only, so a lost or repeated task leaves no wrong record.
    """
    spark = docs.sparkSession
    file = read_model_file(tokenizer_path)
    width = 2 if max(vocabulary_size(file), end_id + 1) <= 1 << 16 else 4
    model = spark.sparkContext.broadcast(file)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_id_cache(model.value)
        files, root = pyarrow.fs.FileSystem.from_uri(arrow_uri(folder))
        shard, out, offset, before = f"{uuid.uuid4().hex}.ids", None, 0, 0
        for batch in in_slices(batches):
            if out is None:
                files.create_dir(f"{root}/shards", recursive=True)
                out = files.open_output_stream(f"{root}/shards/{shard}")
            words = [_chunks(t or "") for t in batch.column(1).to_pylist()]
            rows = []
            for doc_id, parts in zip(batch.column(0).to_pylist(), cache.lookup(words), strict=True):
                ids = np.append(np.frombuffer(b"".join(parts), "<u4"), np.uint32(end_id))
                record = frame(ids.astype(f"<u{width}").tobytes())
                rows.append((doc_id, shard, offset, width, len(ids), before))
                out.write(record)
                offset += len(record)
                before += len(ids)
            yield _index_batch(rows)
        if out is not None:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    names = ["doc_id", "shard", "offset", "id_bytes", "n_ids", "ids_before"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_token_records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read and verify the records.

    Returns ``doc_id``; ``start``, the number of ids in all records before; ``n_ids``;
    ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers; and ``ids``
    unless left out.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(arrow_uri(folder))
        for batch in in_slices(batches):
            columns = batch.to_pydict()
            ids, opened, name = [], None, None
            for shard, offset, width, count in zip(
                    columns["shard"], columns["offset"], columns["id_bytes"], columns["n_ids"], strict=True):
                if shard != name:
                    opened, name = files.open_input_file(f"{root}/shards/{shard}"), shard
                payload, _ = unframe(opened.read_at(width * count + 16, offset))
                ids.append(np.frombuffer(payload, f"<u{width}").astype("<i4"))
            found = [batch.column(0), batch.column(1), batch.column(5),
                     pa.array([len(i) for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64())]
            if with_ids:
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                found.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))))
            yield pa.RecordBatch.from_arrays(found, names)

    schema = "doc_id long, shard string, ids_before long, n_ids long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    # One row per shard: as many as there were writing tasks.
    shards = index.groupBy("shard").agg(F.min("doc_id").alias("first_id"), F.sum("n_ids").alias("n"))
    ahead = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    base = shards.select("shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))
    records = index.mapInArrow(read, schema).join(F.broadcast(base), "shard")
    start = (F.col("base") + F.col("ids_before")).alias("start")
    return records.select("doc_id", start, *names[3:])
