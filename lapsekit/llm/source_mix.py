"""Mix the sources of a corpus to target sizes.

The documents of a source are shuffled, strung together and cut into blocks of
equal numbers of words.  The mix is a row of slots, each with one block.  Which
source fills a slot is decided by a van der Corput sequence: its points spread
evenly over the unit interval at every length, and each source owns a part of
that interval as wide as its share.  So any stretch of the mix holds all sources
in about their final proportions.  The first slot of a source takes its first
block, the second slot the second, and so on; a source that is to be repeated is
shuffled anew for every pass.

Everything runs in Spark's own operators.  A source may hold most of the corpus:
positions within it are added up over buckets of a few thousand rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lapsekit.llm.tables import corpus_table
from lapsekit.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]*"
BLOCK_WORDS = 4096
ROWS_PER_BUCKET = 4096
MAX_BROADCAST_SOURCES = 100_000


def document_sizes(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Count the words of every document and store the counts at ``path``.

    Columns: ``row`` (a key of the stored row, so repeated and null ids do no
    harm), ``doc_id``, ``source`` and ``size``.  Null texts have size 0.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """How many words the mix takes of each source: ``source_no``, ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, get the ``weights`` in turn, which
    repeat.  Together they share ``share`` times the words of all documents by
    weight.  No target exceeds ``max_repeats`` times its source; what a source
    can't take goes to the others by weight.
    """
    everything = W.partitionBy()  # one row a source
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = everything.orderBy("full_at", "source_no")
    # With the sources that are full first capped, the others stand at this level.  The highest such level is where no more get full.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(capped.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(capped.rowsBetween(0, W.unboundedFollowing))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", turn).withColumn("most", F.col("source_size") * max_repeats).withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("source_no", "source", "source_size", "target")
    )


def _with_start(rows: DataFrame, group: list[str], bucket: Column, order: list[str], size: Column) -> DataFrame:
    """Add ``start``: the total size of the rows before each one in its group, by bucket and then by ``order``.

    No task holds a group, only buckets of it and one row a bucket.
    """
    rows = rows.withColumn("bucket", bucket).withColumn("own_size", size)
    keys = [*group, "bucket"]
    before = (W.unboundedPreceding, -1)
    buckets = (
        rows.groupBy(*keys).agg(F.sum("own_size").alias("bucket_size"))
        .withColumn("bucket_start", F.sum("bucket_size").over(W.partitionBy(*group).orderBy("bucket").rowsBetween(*before)))
        .drop("bucket_size")
    )
    within = F.sum("own_size").over(W.partitionBy(*keys).orderBy(*order).rowsBetween(*before))
    start = F.coalesce("bucket_start", F.lit(0)) + F.coalesce(within, F.lit(0))
    return rows.join(buckets, keys).withColumn("start", start).drop("bucket", "own_size", "bucket_start")


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources`` to rows that name a source, null included."""
    if sources.count() <= MAX_BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return rows.join(sources.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def mix_sources(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 29) -> DataFrame:
    """The mix: which words of which document fill which slot.

    ``sizes`` has the columns of ``document_sizes`` and must be stored, as it is
    read more than once; ``targets`` has those of ``source_targets``.  One row
    per piece of a document: ``slot``, ``source``, ``position`` (its first word
    within the slot's block), ``row``, ``doc_id``, ``pass_no`` (from 0),
    ``first_word`` and ``end_word`` (end excluded).  Read in order of slot,
    source and position it is the mixed corpus.

    A source gives exactly its target, rounded to whole words, and uses up each
    pass before it starts the next one.  A source too small for a slot of its
    own shares one.  Documents without words are in no slot.  Repeated rows are
    mixed separately.  The same input gives the same mix.
    """
    wanted = targets.withColumn("take", F.round("target").cast("long")).where("take > 0 AND source_size > 0")
    total = wanted.agg(F.sum("take")).first()[0] or 0
    digits = max(1, math.ceil(math.log2(max(1, total / block_words))))
    n_slots = 1 << digits

    def edge(taken: Column) -> Column:
        return F.least(F.floor(taken / F.lit(max(1, total)) * n_slots), F.lit(n_slots - 1))

    through = F.sum("take").over(W.orderBy("source_no"))
    shares = (
        wanted.withColumn("low", edge(through - F.col("take"))).withColumn("high", F.when(through == total, n_slots).otherwise(edge(through)))
        .withColumn("slots", F.greatest(F.col("high") - F.col("low"), F.lit(1)))
        .withColumn("block", F.ceil(F.col("take") / F.col("slots")))
        .select("source_no", "source", "source_size", "take", "low", "slots", "block")
        .checkpoint()
    )

    # The points of the sequence in a source's interval are its whole cells; a cell's bits in reverse say when its point comes.
    cells = (
        shares.select("source_no", "low", "slots", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / 65536))).alias("part"))
        .repartition("source_no", "part")
        .select("source_no", "slots", F.explode(F.sequence(F.col("low") + F.col("part") * 65536, F.col("low") + F.least(F.col("slots"), (F.col("part") + 1) * 65536) - 1)).alias("cell"))
    )
    slots = cells.withColumn("slot", F.conv(F.reverse(F.lpad(F.bin("cell"), digits, "0")), 2, 10).cast("long"))
    slot_bucket = F.floor(F.col("slot") / n_slots * F.ceil(F.col("slots") / ROWS_PER_BUCKET))
    ranked = _with_start(slots, ["source_no"], slot_bucket, ["slot"], F.lit(1)).select("source_no", F.col("start").alias("rank"), "slot")

    counts = sizes.where("size > 0").groupBy("source").agg(F.ceil(F.count("*") / ROWS_PER_BUCKET).alias("buckets"))
    known = shares.join(counts.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source", "low", "slots")
    passes = F.sequence(F.lit(0), F.floor((F.col("take") - 1) / F.col("source_size")))
    records = with_source(sizes.where("size > 0"), known).withColumn("pass_no", F.explode(passes)).withColumn("order", F.xxhash64(F.lit(seed), "pass_no", "doc_id"))
    begin, end = F.col("begin"), F.least(F.col("begin") + F.col("size"), F.col("take"))
    block_start = F.col("rank") * F.col("block")
    pieces = (
        _with_start(records, ["source_no", "pass_no"], F.pmod(F.col("order"), F.col("buckets")), ["order", "size", "row"], F.col("size"))
        .withColumn("begin", F.col("pass_no") * F.col("source_size") + F.col("start")).where("begin < take")
        .withColumn("rank", F.explode(F.sequence(F.floor(begin / F.col("block")), F.floor((end - 1) / F.col("block")))))
        .select(
            "source_no", "rank", "source", "row", "doc_id", F.col("pass_no").cast("int").alias("pass_no"),
            F.greatest(begin - block_start, F.lit(0)).alias("position"),
            F.greatest(block_start - begin, F.lit(0)).alias("first_word"),
            (F.least(end, block_start + F.col("block")) - begin).alias("end_word"),
        )
    )
    return pieces.join(ranked, ["source_no", "rank"]).select("slot", "source", "position", "row", "doc_id", "pass_no", "first_word", "end_word")


def piece_text(text: str, first_word: str = "first_word", end_word: str = "end_word") -> Column:
    """The words of a piece with the white space behind each, from the text of its document."""
    words = F.regexp_extract_all(text, F.lit(WORD + SPACE), F.lit(0))
    return F.concat_ws("", F.slice(words, (F.col(first_word) + 1).cast("int"), (F.col(end_word) - F.col(first_word)).cast("int")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to half as many words again, and tell how much of each one the mix takes."""
    sizes = document_sizes(corpus_table(spark, data_dir, "documents"), scratch_path(spark, "sizes"))
    targets = source_targets(sizes, weights=[5, 2, 1]).checkpoint()
    taken = mix_sources(sizes, targets).groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return with_source(sizes, targets).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )
