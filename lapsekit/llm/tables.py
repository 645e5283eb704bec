"""Reading the corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under the names ``doc_id`` and ``text``.

    Operators start from this, so further columns of the input are neither
    read nor able to clash with the columns an operator makes.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def id_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc_id`` as text, for the way through pandas, where whole numbers beside a null turn into floats."""
    return docs.withColumn("doc_id", F.col("doc_id").cast("string"))


def typed_ids(result: DataFrame, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``result`` with the text ids turned back into the type they have in ``docs``."""
    return result.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
