"""The operators of this package applied to whole tables with production settings.

Every job takes a session and a folder of Parquet tables and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.llm import bpe, decontaminate, html_text, language, phrases, quality, search, secret_scan, simhash, surrogates, token_shards, toxicity, vectors
from ahuflow.llm.tables import table
from ahuflow.session import fresh_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract(table(spark, folder, "pages"))


def token_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as one token sequence; place, length and checksum of each as read back."""
    path = fresh_dir(spark, "token-shards")
    token_shards.write(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_shards.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, checksum of the ids and checksum of the decoded bytes of every document."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = bpe.decode(bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document (three words, three bits)."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=3, distance=3)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-equal embeddings and near-duplicate component of every embedding."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"), cosine=0.95)


def held_out(column: str = "doc_id"):
    """Whether a document is kept for measuring, a fifth of all by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The classifier trained on the labelled documents that are not held out."""
    return toxicity.fit(docs, table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and class of every document."""
    docs = table(spark, folder, "documents")
    return toxicity.score(docs, toxicity_model(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document, learnt from good and unlabelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs.where(~held_out()), table(spark, folder, "labels").where(~held_out()))
    return quality.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its edits."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return phrases.collocations(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, folder, "documents")
    return language.predict(docs, language.fit(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _listed(column: str):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and checksum of the open ones, and all spans."""
    def count(kind: str):
        return F.size(F.filter("open", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.scan(table(spark, folder, "documents")).select(
        "doc_id", *map(count, secret_scan.KINDS), F.sha2(_listed("open").cast("binary"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.pseudonymize(table(spark, folder, "documents"), key)
