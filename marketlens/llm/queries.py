"""Each operator applied to the tables of a data folder, as ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    bpe, decontaminate, fingerprints, html_text, periodic_runs, quality, sharding, shingle_join, signature_forest,
    suffix_dedup, token_files, toxicity, vector_clusters,
)
from marketlens.llm.rows import table

END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards placed by document id, and their place among 25."""
    placed = sharding.shard_documents(table(spark, base, "documents"), 24)
    return placed.withColumn("law", F.lit("key"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Offsets and checksums of all documents, read back from token files."""
    manifest = token_files.write_tokens(
        table(spark, base, "documents"), token_files.token_folder(spark),
        tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.read_tokens(manifest, keep_ids=False)


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_documents(table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"),
                                keep_ids=False)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return fingerprints.fingerprint_documents(table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all pages."""
    return html_text.extract_pages(table(spark, base, "pages"))


def _fold(parts: int) -> Column:
    """A document's part in splitting off held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _labels(spark: SparkSession, base: str, name: str, learn: Column) -> DataFrame:
    return table(spark, base, "labels").where(learn).select("doc_id", F.col(name).alias("label"))


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out."""
    docs, held_out = table(spark, base, "documents"), _fold(5) == 0
    model = quality.train(docs, _labels(spark, base, "quality", ~held_out))
    return _judged(quality.score_documents(docs, model), held_out, QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity scores of all documents; a third of the labels is held out."""
    docs, held_out = table(spark, base, "documents"), _fold(3) == 1
    model = toxicity.train(docs, _labels(spark, base, "toxic", ~held_out))
    return _judged(toxicity.tag_documents(docs, model), held_out, TOXIC_THRESHOLD)


def document_links(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.link_documents(table(spark, base, "documents"), words=3, similarity=0.9)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have."""
    return suffix_dedup.remove_repeats(table(spark, base, "documents"), keep_text=False)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return signature_forest.link_near_copies(table(spark, base, "documents"), words=2, similarity=0.8)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return vector_clusters.cluster_vectors(table(spark, base, "embeddings"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of repeated words in each document, its longest run, and digests
    of all runs and of the text without repeats."""
    runs = F.arrays_zip("starts", "lengths", "periods")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(
        r["lengths"].alias("length"), (-r["starts"]).alias("before"), (-r["periods"]).alias("shorter"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["starts"], r["lengths"], r["periods"]), F.lit("\n")))
    return (periodic_runs.collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("starts").cast("bigint").alias("n_runs"),
                    (-F.col("longest.before")).alias("start"), F.col("longest.length"),
                    (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
