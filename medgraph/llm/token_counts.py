"""Token counts per document, kept in a cache keyed by content and tokenizer.

A corpus is counted again and again as it grows and is re-filtered.  Each distinct
text is therefore encoded once per tokenizer version: its count is stored under the
digests of both, later runs look it up, and only unseen texts are encoded.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medgraph.llm.common import ChunkCache, read_model_file
from medgraph.session import path_exists

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
_SPACED = re.compile(" +[^ ]*")


@lru_cache(maxsize=4)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=4)
def _piece_counts(model: bytes) -> ChunkCache:
    """Token counts of words under a sentencepiece model whose pieces never run past a word's end."""
    processor = _processor(model)
    if any(re.search("[^▁]▁", processor.id_to_piece(k)) for k in range(processor.get_piece_size())):
        raise ValueError("this model has pieces that reach across words")
    # The encoder gives nothing for an empty text, but a lone space at a text's end is one piece.
    return ChunkCache(lambda chunks: [
        len(ids) if chunk else 1
        for chunk, ids in zip(chunks, processor.encode(chunks, num_threads=1), strict=True)
    ])


def _chunks(text: str) -> list[str]:
    """Split where a word ends; joined with single spaces, single-spaced chunks give the text."""
    parts = text.split(" ")
    return [c[1:] for c in _SPACED.findall(" " + text)] if "" in parts else parts


def count_pieces(texts: list[str], model: bytes) -> list[int]:
    """Token counts of whole texts, equal to encoding each in one go."""
    # The tokenizer's own mark for a space can stand in a text; its neighbours then decide.
    marked = [k for k, t in enumerate(texts) if "▁" in t]
    counts = _piece_counts(model).lookup([_chunks(t) if t and "▁" not in t else [] for t in texts])
    sums = [sum(c) for c in counts]
    for k, ids in zip(marked, _processor(model).encode([texts[k] for k in marked], num_threads=1), strict=True):
        sums[k] = len(ids)
    return sums


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Tokens per document, with counts of unseen texts appended to the cache.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null text
    counts as empty.  Returns ``doc_id, n_bytes, n_tokens`` for every row, repeated
    and null ids included.  Copies of a text are recognised by digest before any text
    moves, so a text held by very many rows is encoded once and never gathered.
    """
    spark = docs.sparkSession
    model = read_model_file(tokenizer_path)
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("content"))

    def cached() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)

    wanted = docs.select(F.col("doc_id").alias("id"), text.alias("text"))
    firsts = keyed.groupBy("content").agg(F.min("doc_id").alias("id"))
    if path_exists(spark, cache_path):
        firsts = firsts.join(cached(), "content", "left_anti")
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(count_pieces(texts.to_pylist(), shared.value), pa.int64())

    # The build side holds ids only; texts stream past it without being sorted.
    misses = wanted.join(
        firsts.hint("shuffle_hash"), wanted["id"].eqNullSafe(firsts["id"]), "left_semi")
    misses.select(
        F.sha2("text", 256).alias("content"), F.lit(version).alias("tokenizer"), counted("text").alias("n_tokens")
    ).write.mode("append").parquet(cache_path)

    counts = cached().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
