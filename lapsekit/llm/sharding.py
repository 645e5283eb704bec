"""Shuffle a corpus on disk and deal it into training shards.

Two passes, both in Spark's own operators:

1. *Scatter.*  A seeded hash of its key sends every record to a shard and to
   one of the shard's buckets.  Buckets are sized to fit a task's memory, and
   each is a shuffle partition of its own.
2. *Shuffle.*  Each bucket is permuted by Spark's seeded ``shuffle`` (a
   Fisher-Yates pass) and written as one file.

The shard depends on the key and the number of shards alone.  Shard ``i``
claims a key with probability ``1 / (i + 1)`` and the highest claim wins, so
all shards are equally likely, and with one shard more, records move only into
the new one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lapsekit.llm.tables import corpus_table, keyed_texts
from lapsekit.session import scratch_path

RECORD_OVERHEAD = 16
MAX_BROADCAST_BUCKETS = 1_000_000


def record_bytes(text: str | Column) -> Column:
    """Size of a record: the UTF-8 bytes of its text plus a fixed overhead."""
    c = F.col(text) if isinstance(text, str) else text
    return (F.coalesce(F.octet_length(c), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def _claims(key: Column, shard: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), shard, key), shard.cast("long") + 1) == 0


def shard_of(key: str | Column, n_shards: int, seed: int) -> Column:
    """Shard of a key among ``n_shards``; growing by one moves keys only into the new shard."""
    k = F.col(key) if isinstance(key, str) else key
    candidates = F.sequence(F.lit(0), F.lit(n_shards - 1))
    return F.array_max(F.filter(candidates, lambda i: _claims(k, i, seed))).cast("int")


def write_shuffled_shards(
    records: DataFrame,
    path: str,
    n_shards: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write ``records`` to ``path`` in shuffled order and return the stored shards.

    Result columns: ``shard``, ``slot`` (position within the shard, gapless
    from 0) and ``record`` (the whole input row as a struct, so its column
    names never clash).  A file holds one bucket, so a filter on ``shard``
    reads that shard's files only.

    Null texts count as empty and null keys share one shard.  Repeated rows are
    all kept.  An empty input gives an empty result.
    """
    total = records.agg(F.sum(record_bytes(text_col))).first()[0] or 0
    per_shard = max(1, math.ceil(total / (n_shards * bucket_bytes)))
    key = F.col(key_col)
    placed = records.select(
        shard_of(key, n_shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), key), F.lit(per_shard)).cast("int").alias("bucket"),
        F.struct(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("record")).alias("row"),
    ).withColumn("file", F.col("shard") * per_shard + F.col("bucket"))
    (
        placed.repartitionById(n_shards * per_shard, F.col("file"))
        .groupBy("file", "shard", "bucket")
        # Sorting first makes the permutation independent of the order in which blocks arrive.
        .agg(F.shuffle(F.sort_array(F.collect_list("row")), F.lit(seed)).alias("rows"))
        .select("shard", "bucket", F.posexplode("rows").alias("position", "row"))
        .select("shard", "bucket", "position", "row.record")
        .write.parquet(path)
    )
    written = records.sparkSession.read.parquet(path)
    earlier = W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        written.groupBy("shard", "bucket").count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )
    if n_shards * per_shard <= MAX_BROADCAST_BUCKETS:  # one short row a bucket; beyond that both sides are shuffled
        starts = F.broadcast(starts)
    return written.join(starts, ["shard", "bucket"]).select(
        "shard", (F.col("start") + F.col("position")).alias("slot"), "record"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shuffled shards: where each was written, and a checksum of the text there."""
    n_shards, seed = 40, 17
    docs = keyed_texts(corpus_table(spark, data_dir, "documents"))
    shards = write_shuffled_shards(docs, scratch_path(spark, "shards"), n_shards, seed=seed)
    doc_id, text = F.col("record.doc_id"), F.col("record.text")
    return shards.select(
        doc_id.alias("doc_id"),
        record_bytes(text).alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        F.when(_claims(doc_id, F.lit(n_shards), seed), F.lit(n_shards)).otherwise(F.col("shard")).alias("grown_shard"),
    )
