"""Token ids in seekable compressed files.

A file is a row of independent zstandard frames, each with the ids of whole
documents as little-endian unsigned 32-bit integers, and ends with a seek table
in zstandard's public seekable format: sizes and a checksum for every frame.
Any zstandard tool can unpack a file whole, and a reader that wants some
documents fetches and unpacks only their frames.

An index table (Parquet) beside the files names the file, frame and position
of each document.  Tasks write under names of their own and the index takes
only what finished tasks report, so a retried task leaves no double entries.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsekit.llm.tables import corpus_table, id_texts, keyed_texts, typed_ids
from lapsekit.llm.word_encoder import WordEncoder
from lapsekit.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
FRAME_BYTES = 1 << 18
# Numbers of the seekable format: skippable frame, end of the table, "entries have checksums".
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80


class FrameWriter:
    """Appends frames to an open binary file; ``close`` adds the seek table."""

    def __init__(self, sink, level: int = 3):
        self._sink, self._pack, self._table = sink, zstandard.ZstdCompressor(level=level), []

    def write(self, data: bytes) -> None:
        frame = self._pack.compress(data)
        self._sink.write(frame)
        self._table.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        footer = struct.pack("<IBI", len(self._table), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        entries = b"".join(self._table)
        self._sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)


class FrameReader:
    """Random access to the frames of an open, seekable binary file."""

    def __init__(self, source, size: int):
        self._source, self._unpack = source, zstandard.ZstdDecompressor()
        source.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 12 * n)
        self._table = np.frombuffer(source.read(12 * n), "<u4").reshape(n, 3)
        self._starts = np.concatenate(([0], np.cumsum(self._table[:, 0], dtype=np.int64)))

    def read(self, frame: int) -> bytes:
        packed, size, checksum = map(int, self._table[frame])
        self._source.seek(int(self._starts[frame]))
        data = self._unpack.decompress(self._source.read(packed), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return data


_word_ends = re.compile(r"(?<=[A-Za-z])(?=[.,])")


def _spaced_words(text: str) -> list[str]:
    return _word_ends.sub(" ", text).replace("\n", " ").split(" ")


def ids_by_word(tokenizer: Tokenizer, words: list[str], at_once: int = 4096) -> Iterator[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers.

    Thousands of words go in as one sequence, on the task's own thread: that
    takes less time and memory than an encoding for each word, or than threads beside those of other tasks.
    """
    for at in range(0, len(words), at_once):
        part = words[at : at + at_once]
        code = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
        ids, start = np.array(code.ids, "<u4").tobytes(), 0
        for end in (4 * np.searchsorted(code.word_ids, np.arange(len(part)), side="right")).tolist():
            yield ids[start:end]
            start = end


@cache
def word_tokenizer(tokenizer_file: str) -> WordEncoder:
    """Encoder for tokenizers that drop white space and part letters from stops and commas, so that no token spans two words."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return WordEncoder(lambda words: ids_by_word(tokenizer, words), _spaced_words)


@cache
def word_token_counter(tokenizer_file: str) -> WordEncoder:
    """Like :func:`word_tokenizer`, but gives the number of ids alone, which takes less memory."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return WordEncoder(lambda words: (len(ids) // 4 for ids in ids_by_word(tokenizer, words)), _spaced_words, join=sum)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Tokenize ``docs`` and write their ids below ``path`` in ascending order of id; returns the index.

    Index columns: ``doc_id``, ``file``, ``file_no`` (files in id order),
    ``frame``, ``frame_start`` (first id within the frame), ``start`` (ids in
    all files before the document) and ``n_tokens``.  ``end_id`` closes every
    document.  Null texts are empty; null ids come first; repeated ids are kept
    next to each other.  A frame holds whole documents, so a document longer
    than ``frame_bytes`` has a frame to itself.
    """
    tokenizer_path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        encoder, part = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(path)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as sink:
            writer, frame, pending, size, before = FrameWriter(sink), 0, [], 0, 0
            for batch in (b for rest in ([first], batches) for b in rest):
                for at in range(0, len(batch), 256):
                    docs_in = batch.iloc[at : at + 256]
                    rows = []
                    for doc_id, ids in zip(docs_in["doc_id"], encoder.encode(docs_in["text"].tolist()), strict=True):
                        if size and size + len(ids) + 4 > frame_bytes:
                            writer.write(b"".join(pending))
                            frame, pending, size = frame + 1, [], 0
                        rows.append((doc_id, name, part, frame, size // 4, before, len(ids) // 4 + 1))
                        pending += ids, end
                        size += len(ids) + 4
                        before += len(ids) // 4 + 1
                    yield pd.DataFrame(rows, columns=["doc_id", "file", "file_no", "frame", "frame_start", "file_start", "n_tokens"])
            writer.write(b"".join(pending))
            writer.close()

    texts = keyed_texts(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    written = (
        id_texts(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
        .mapInPandas(write, "doc_id string, file string, file_no int, frame int, frame_start long, file_start long, n_tokens long")
    )
    typed_ids(written, docs, id_col).write.parquet(f"{path}/index")
    index = docs.sparkSession.read.parquet(f"{path}/index")
    earlier = W.orderBy("file_no").rowsBetween(W.unboundedPreceding, -1)  # over one row a file
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n")).select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return index.join(files, "file_no").select(
        "doc_id", "file", "file_no", "frame", "frame_start", (F.col("earlier") + F.col("file_start")).alias("start"), "n_tokens"
    )


def read_token_files(index: DataFrame, path: str) -> DataFrame:
    """Fetch the documents named by rows of the index: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary).

    Only the frames that hold these documents are read; each checksum is verified.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        opened, at, source, reader, data = None, None, None, None, b""
        try:
            for batch in batches:
                ids = []
                for name, frame, start, n in zip(batch["file"], batch["frame"], batch["frame_start"], batch["n_tokens"], strict=True):
                    if name != opened:
                        if source:
                            source.close()
                        source = store.open_input_file(f"{folder}/{name}")
                        reader, opened, at = FrameReader(source, source.size()), name, None
                    if frame != at:
                        data, at = reader.read(frame), frame
                    ids.append(data[4 * start : 4 * (start + n)])
                yield batch[["doc_id", "start", "n_tokens"]].assign(ids=ids)
        finally:
            if source:
                source.close()

    return typed_ids(id_texts(index.sortWithinPartitions("file_no", "frame")).mapInPandas(read, "doc_id string, start long, n_tokens long, ids binary"), index)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return a checksum of what each holds when read back."""
    path = scratch_path(spark, "tokens")
    index = write_token_files(corpus_table(spark, data_dir, "documents"), path)
    return read_token_files(index, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
