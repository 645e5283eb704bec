"""Compress vectors to a few bytes each with codebooks of integer vectors.

Components are scaled and floored to integers, and each vector is cut into
parts.  Every part is replaced by the number of the nearest entry in its
position's codebook, which a few rounds of k-means fit to all vectors.

All distances are exact.  Integers are split into limbs so short that sums of
their products stay below 2^53, where floating-point matrix products make no
error; the products of the limbs are put together again as 64-bit integers.
Codes therefore don't depend on the machine, the order of rows or the batches.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lapsekit.llm.tables import corpus_table
from lapsekit.session import scratch_path

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
ROWS_AT_ONCE = 2048
MAX_BROADCAST_LABELS = 1_000_000


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as digits of ``bits`` bits, lowest first; the last digit has the sign."""
    out = []
    while values.size and max(int(values.max()), -int(values.min())) >= 1 << bits:
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of 64-bit integers, without error wherever the result fits 64 bits."""
    bits = (52 - max(1, a.shape[-1]).bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y).astype(np.int64) << (bits * (i + j))
    return total


class Codebooks:
    """One codebook for each part position of vectors of one length."""

    def __init__(self, seeds: np.ndarray, parts: int = PARTS, scale: int = SCALE):
        """``seeds`` are the vectors (one a row) whose parts are the first entries."""
        self.length, self.parts, self.scale = seeds.shape[1], parts, scale
        edges = [self.length * i // parts for i in range(parts + 1)]
        width = max(1, *np.diff(edges).tolist())
        # Where the length is no multiple of the parts, shorter parts are filled up with a zero column.
        self._columns = np.full((parts, width), self.length)
        for part, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            self._columns[part, : end - start] = np.arange(start, end)
        self.entries = self._cut(seeds)

    def _cut(self, vectors: np.ndarray) -> np.ndarray:
        """Integer parts of vectors: position by row by component."""
        # Beyond this bound a squared distance might not fit 64 bits.
        most = math.isqrt((1 << 61) // max(1, self.length)) - 1
        whole = np.clip(np.floor(np.asarray(vectors, np.float64) * self.scale), -most, most).astype(np.int64)
        filled = np.concatenate((whole, np.zeros((len(whole), 1), np.int64)), axis=1)
        return filled[:, self._columns].transpose(1, 0, 2)

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry numbers (position by row), squared distances to them, and the integer parts themselves."""
        cut = self._cut(vectors)
        dots = exact_products(cut, self.entries.transpose(0, 2, 1))
        distances = (self.entries**2).sum(axis=2)[:, None, :] - 2 * dots
        codes = distances.argmin(axis=2)  # the first of equals
        nearest = np.take_along_axis(distances, codes[:, :, None], axis=2)[:, :, 0]
        return codes, nearest + (cut**2).sum(axis=2), cut

    def totals(self, vectors: np.ndarray) -> np.ndarray:
        """For every entry the component sums of the parts nearest to it, and behind them their number."""
        codes, _, cut = self.assign(vectors)
        out = np.zeros((*self.entries.shape[:2], self.entries.shape[2] + 1), np.int64)
        for part in range(self.parts):
            np.add.at(out[part, :, :-1], codes[part], cut[part])
            out[part, :, -1] = np.bincount(codes[part], minlength=out.shape[1])
        return out

    def refit(self, totals: np.ndarray) -> None:
        """Move every used entry to the floored mean of its parts."""
        n = totals[:, :, -1:]
        self.entries = np.where(n > 0, totals[:, :, :-1] // np.maximum(n, 1), self.entries)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Approximate vectors (one a row) of codes (row by position)."""
        out = np.zeros((len(codes), self.length + 1))
        for part, columns in enumerate(self._columns):
            out[:, columns] = (self.entries[part][codes[:, part]] + 0.5) / self.scale
        return out[:, :-1]

    def sha256(self) -> str:
        """Digest of all components in decimal, by position, entry and component, with commas between."""
        real = [self.entries[part][:, columns < self.length].ravel() for part, columns in enumerate(self._columns)]
        return hashlib.sha256(",".join(map(str, np.concatenate(real).tolist())).encode()).hexdigest()


def finite(vector: str | Column) -> Column:
    """True for vectors that are not null and hold no null or non-finite component."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def _by_length(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    """The rows of a batch with vectors of one length, a few thousand at a time."""
    for length, rows in batch.groupby(batch["vector"].map(len), sort=False):
        for at in range(0, len(rows), ROWS_AT_ONCE):
            part = rows.iloc[at : at + ROWS_AT_ONCE]
            yield length, part, np.stack(part["vector"].to_list()).reshape(len(part), length)


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> dict[int, Codebooks]:
    """Codebooks by vector length, fitted to all rows (``id``, ``vector``).

    The vectors of the ``entries`` smallest ids are the first entries.  Only
    codebooks and one sum for each of their components reach the driver.
    """
    if entries > 256:
        raise ValueError("a code has one byte a part, so a codebook has at most 256 entries")
    first = W.partitionBy("length").orderBy(F.col("id").asc_nulls_last(), "vector")
    seeds = rows.withColumn("length", F.size("vector")).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= entries).collect()
    books = {}
    for length in {r["length"] for r in seeds}:
        chosen = sorted((r["rank"], r["vector"]) for r in seeds if r["length"] == length)
        books[length] = Codebooks(np.array([v for _, v in chosen], np.float64).reshape(len(chosen), length), parts, scale)

    for _ in range(rounds):

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for length, _, vectors in _by_length(batch):
                    sums[length] = sums.get(length, 0) + books[length].totals(vectors)
            for length, found in sums.items():
                at = np.flatnonzero(found)
                yield pd.DataFrame({"length": length, "place": at, "total": found.ravel()[at]})

        found = rows.select("vector").mapInPandas(add_up, "length int, place int, total long").groupBy("length", "place").agg(F.sum("total").alias("total")).toPandas()
        for length, sums in found.groupby("length"):
            entries_now = books[length].entries
            totals = np.zeros((*entries_now.shape[:2], entries_now.shape[2] + 1), np.int64)
            totals.ravel()[sums["place"].to_numpy()] = sums["total"].to_numpy()
            books[length].refit(totals)
    return books


def compress_vectors(rows: DataFrame, books: dict[int, Codebooks]) -> DataFrame:
    """All columns of ``rows`` but ``vector``, with ``code`` (one byte a part), ``error`` (squared distance in scaled integers) and ``length``."""
    kept = [f for f in rows.schema if f.name != "vector"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part, vectors in _by_length(batch):
                codes, errors, _ = books[length].assign(vectors)
                yield part.drop(columns="vector").assign(code=[c.tobytes() for c in codes.T.astype(np.uint8)], error=errors.sum(axis=0), length=length)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.select(*(f"`{f.name}`" for f in kept), "vector").mapInPandas(encode, f"{fields}, code binary, error long, length int")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label.

    Embeddings that are null or hold a null or non-finite component are left
    out.  Vectors of each length have codebooks of their own.  Components too
    large for exact 64-bit distances count as the largest possible ones.
    """
    embeddings = corpus_table(spark, data_dir, "embeddings").where(finite("embedding"))
    # Ids and labels stay strings on the way through Python, where a null would turn whole numbers into floats.
    rows = embeddings.select(F.col("vec_id").cast("string").alias("id_text"), F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))
    books = fit_codebooks(embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    path = scratch_path(spark, "codes")
    compress_vectors(rows, books).write.parquet(path)
    codes = spark.read.parquet(path)
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    if errors.count() <= MAX_BROADCAST_LABELS:
        errors = F.broadcast(errors)
    digests = F.create_map(*(F.lit(x) for length, book in books.items() for x in (length, book.sha256()))) if books else F.lit(None).cast("map<int,string>")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id_text").cast("long").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", digests[F.col("length")].alias("codebooks_sha256")
    )
