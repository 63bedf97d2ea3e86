"""From raw documents to token ids: clean, deduplicate, decontaminate, pseudonymize and encode.

Each stage reads the documents that the one before it kept and returns the documents it
keeps, with all their columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ahuflow.llm import bpe, decontaminate, jobs, simhash, surrogates, toxicity
from ahuflow.llm.tables import stored, table


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as pairs of a row number and the whole row, so that rows of one id or none are told apart."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole")), "numbered")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``rejected``."""
    gone = stored(rejected.toDF("rejected_row").distinct(), "rejected")
    return rows.join(gone, rows.row == gone.rejected_row, "left_anti").select("whole.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts.  Null and empty texts are not toxic."""
    score = toxicity.scored("text", jobs.toxicity_model(spark, docs, folder))
    return docs.where((F.coalesce(F.length("text"), F.lit(0)) == 0) | (score < 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row from each group of near copies, repeated rows included."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select("row", "whole.text"), id_col="row", words=3, distance=3)
    return without(rows, groups.where("doc_id <> component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows = numbered(docs)
    found = decontaminate.contaminated(rows.select("row", "whole.text"), table(spark, folder, "benchmark"), id_col="row")
    return without(rows, found.select("doc_id"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and their new length."""
    return surrogates.pseudonymize(docs, "corpus").withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, their number and the checksum of the text they decode to."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each returns."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
