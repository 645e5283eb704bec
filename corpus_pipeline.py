"""Turn a table of documents into packed training sequences.

Four stages, each on what the one before kept: toxic documents go, one document
of each near-duplicate group stays, passages that an earlier document holds are
cut, and what is left is packed into sequences of a few permitted lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.near_duplicates import near_duplicate_groups
from lapsekit.llm.packing import pack_documents, token_lengths
from lapsekit.llm.repeated_passages import cut_repeats, repeated_passages
from lapsekit.llm.tables import corpus_table
from lapsekit.llm.toxicity import fit_examples, toxic_score
from lapsekit.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half, learnt from the labelled documents of the data folder."""
    index = fit_examples(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return docs.where(toxic_score(spark, index) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; texts without words all stay."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds."""
    return cut_repeats(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(token_lengths(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is kept below the checkpoint folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
