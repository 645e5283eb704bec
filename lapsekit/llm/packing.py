"""Pack documents into training sequences of several permitted lengths.

Best-fit packing with variable capacities: documents are taken longest first
and go into the open sequence that they fill best.  When none has room, the
capacity with the lowest expected cost per token is opened, and at the end
every sequence is cut down to the shortest permitted length that still holds
its contents.  Documents longer than the longest sequence are split first, so
no token is dropped.
"""

from __future__ import annotations

import bisect
import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.tables import corpus_table, id_texts, keyed_texts, typed_ids
from lapsekit.llm.token_files import TOKENIZER_FILE, word_token_counter

CAPACITIES = (2048, 4096, 8192, 16384)


def sequence_cost(capacity: int, attention_span: int = 32768, fixed: int = 64) -> float:
    """Relative cost of training on one sequence: a fixed part, a linear part and attention."""
    return fixed + capacity * (1.0 + capacity / attention_span)


def pack_lengths(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each item, and the final capacity of each sequence.

    Every length must lie between 0 and the largest capacity.  Items of equal
    length are taken in the order given.
    """
    sizes = sorted(capacities)
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # (free tokens, sequence) in ascending order
    opened: list[int] = []
    used: list[int] = []
    remaining = int(lengths.sum())
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        at = bisect.bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            # What is still to come can fill the rest of a new sequence, so its cost is
            # shared by as many tokens as it will hold.
            def unit_cost(size: int) -> float:
                held = min(size, max(remaining, 1))
                return sequence_cost(sizes[bisect.bisect_left(sizes, held)]) / held

            free = min((s for s in sizes if s >= n), key=unit_cost)
            b = len(opened)
            opened.append(free)
            used.append(0)
        bins[item], offsets[item] = b, used[b]
        used[b] += n
        remaining -= n
        if free > n:
            bisect.insort(room, (free - n, b))
    final = np.array([sizes[bisect.bisect_left(sizes, u)] for u in used], np.int64)
    return bins, offsets, final


def pack_documents(
    lengths: DataFrame,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    capacities: Sequence[int] = CAPACITIES,
    pieces_per_task: int = 100_000,
) -> DataFrame:
    """Place every document in a training sequence.

    One row per piece of a document: ``doc_id``, ``piece`` (from 0),
    ``piece_start`` and ``n_tokens`` (the piece within the document),
    ``sequence_id``, ``sequence_start`` (the piece within the sequence),
    ``capacity`` and ``filled`` of the sequence.

    Only ids and lengths are dealt out, evenly and without regard to any key,
    to tasks of about ``pieces_per_task`` pieces, each packed on its own.  Null
    or negative lengths count as 0; such documents still get a place.  Repeated
    rows are placed separately.
    """
    longest = max(capacities)
    n = F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0)).cast("long")
    pieces = (
        lengths.select(F.col(id_col).alias("doc_id"), n.alias("total")).checkpoint()  # read twice, and costly where texts are tokenized for it
        .select("doc_id", "total", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / longest) - 1, F.lit(0)))).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * longest).alias("piece_start"), F.least(F.col("total") - F.col("piece") * longest, F.lit(longest)).alias("n_tokens"))
    )
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        # In a fixed order, so a task that runs again places equal lengths the same way.
        part = pd.concat(parts, ignore_index=True).sort_values(["doc_id", "piece"], ignore_index=True)
        bins, offsets, final = pack_lengths(part["n_tokens"].to_numpy(), capacities)
        filled = np.bincount(bins, weights=part["n_tokens"], minlength=len(final)).astype(np.int64)
        yield part.assign(
            sequence_id=(TaskContext.get().partitionId() << 33) + bins,
            sequence_start=offsets,
            capacity=final[bins],
            filled=filled[bins],
        )

    packed = id_texts(pieces.repartition(tasks)).mapInPandas(
        pack,
        "doc_id string, piece long, piece_start long, n_tokens long, "
        "sequence_id long, sequence_start long, capacity long, filled long",
    )
    return typed_ids(packed, lengths, id_col)


def token_lengths(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document: its tokens and one end mark, as token files hold them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = word_token_counter(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_tokens": [n + 1 for n in counter.encode(part["text"].tolist())]})

    texts = keyed_texts(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return typed_ids(id_texts(texts).mapInPandas(count, "doc_id string, n_tokens long"), docs, id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences by their number of tokens."""
    return pack_documents(token_lengths(corpus_table(spark, data_dir, "documents")))
