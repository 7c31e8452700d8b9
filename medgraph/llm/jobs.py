"""Ready-made jobs over a folder of corpus tables, one function per job.

Each takes a session and the folder that holds ``documents``, ``labels``, ``pages``,
``benchmark`` and ``embeddings`` as Parquet.  Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    language_model,
    license_scan,
    merkle_manifest,
    periodic_runs,
    quality_rules,
    simhash_dedup,
    subword_sampling,
    token_counts,
    token_records,
    toxicity,
)
from medgraph.llm.common import document_remainder, stored
from medgraph.session import work_dir
from medgraph.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
END_ID = 2
LONG_DOCUMENT_TOKENS = 4096


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more linked and grouped, so that one of each group can stay."""
    return embedding_dedup.near_vectors(read_table(spark, root, "embeddings"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and tags in every document, with how far they restrict reuse."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def _learnt_toxicity(spark: SparkSession, root: str) -> bytes:
    labels = read_table(spark, root, "labels").where(document_remainder("doc_id", 5) != 0)
    return toxicity.train(read_table(spark, root, "documents"), labels)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out to measure it."""
    scores = toxicity.score_toxicity(read_table(spark, root, "documents"), _learnt_toxicity(spark, root))
    return scores.select(
        "doc_id", (document_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_words")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it overruns a context of 4,096.

    Counts are kept in ``cache`` for later runs; without one, a new cache is begun.
    """
    counts = token_counts.count_tokens(
        read_table(spark, root, "documents"), _tokenizer(PIECE_MODEL, tokenizers),
        cache or work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def sampled_segmentations(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations per document, as digests, each decoded and compared."""
    return subword_sampling.sample_segmentations(
        read_table(spark, root, "documents"), _tokenizer(PIECE_MODEL, tokenizers), with_ids=False)


def web_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page from its text, markup, address and host."""
    model = language_id.train(read_table(spark, root, "documents"))
    return language_id.page_languages(read_table(spark, root, "pages"), model)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document and whether they contaminate it."""
    return decontamination.contamination_report(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("spans")


def language_model_scores(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from training."""
    return language_model.score_texts(
        read_table(spark, root, "documents"), document_remainder("doc_id", 7) == 2,
        _tokenizer(WORD_MODEL, tokenizers))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are four bits apart or less."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, root, "documents"))


def tokenised_corpus(spark: SparkSession, root: str, tokenizers: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Write the corpus as binary token records, read the files back and list what they hold."""
    folder = folder or work_dir(spark, "token-records")
    token_records.write_token_records(
        read_table(spark, root, "documents"), _tokenizer(WORD_MODEL, tokenizers), folder, END_ID)
    return token_records.read_token_records(spark, folder, with_ids=False).withColumnRenamed("n_ids", "n_tokens")


def dataset_manifest(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Leaf, roots and proof digest of every document, and whether its received copy still fits the root."""
    manifest = merkle_manifest.build_manifest(
        docs, ["doc_id", "source", "lang", "n_chars", "text"], received=received)
    return manifest.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest("proof").alias("proof_sha256"),
                           "folded_root", "verified")


def quality_verdicts(spark: SparkSession, root: str, policy: str = quality_rules.CURRENT_POLICY) -> DataFrame:
    """Quality measurements of every document and whether ``policy`` keeps it.

    The ledger is written first, so that other policies can be tried without the texts.
    """
    entries = stored(quality_rules.ledger(read_table(spark, root, "documents")), "quality-ledger")
    base = quality_rules.fails(quality_rules.POLICIES["base"])
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        (~(base | quality_rules.fails(quality_rules.POLICIES[policy]))).alias("kept"), "failures")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest, and digests of all runs and the collapsed text."""
    found = periodic_runs.find_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    first = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("longest", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without toxic texts, judged by a model of the corpus's labels."""
    return toxicity.drop_toxic(docs, _learnt_toxicity(spark, root))


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without texts in no recognisable language."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    return simhash_dedup.keep_first_of_groups(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without documents that benchmark passages contaminate."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def as_subwords(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled segmentations of ``docs`` as piece ids, ready for subword-regularised training."""
    return subword_sampling.sample_segmentations(docs, _tokenizer(PIECE_MODEL, None))
