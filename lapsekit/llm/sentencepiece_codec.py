"""Encode and decode with SentencePiece models on the tokenizers library.

The model file is read field by field, and its normaliser, space marker,
scores or merges and byte fallback are rebuilt as a ``tokenizers`` pipeline,
which encodes batches on several threads.  Both model kinds are supported:
unigram scores are taken as they are, and for merge models each way to split a
piece into two others becomes a merge, ranked by the piece's score.

Every text is also given whole to the sentencepiece library, so a difference
between the two is seen in each document that has it.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from lapsekit.llm.tables import corpus_table, id_texts, keyed_texts, typed_ids

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)  # kinds of pieces
UNIGRAM, MERGES = 1, 2  # kinds of models


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    escape_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}[wire] if wire != 2 else varint()
        yield number, data[at : at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.add_dummy_prefix, model.remove_extra_spaces, model.escape_spaces = (bool(spec.get(n, 1)) for n in (3, 4, 5))
    if model.kind not in (UNIGRAM, MERGES):
        raise ValueError("only unigram and merge models are supported")
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    ranked = [
        (-score, ids[piece[:cut]], ids[piece[cut:]], cut, piece)
        for piece, score, kind in model.pieces
        if kind == NORMAL
        for cut in range(1, len(piece))
        if piece[:cut] in ids and piece[cut:] in ids
    ]
    return [(piece[:cut], piece[cut:]) for *_, cut, piece in sorted(ranked)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    else:
        vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        core = models.BPE(vocab=vocabulary, merges=_merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback, cache_capacity=0)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_spaces:
        steps += normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")
    marker = SPACE if model.escape_spaces else " "
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(marker))
    if model.escape_spaces:
        steps.append(normalizers.Replace(" ", marker))
    tokenizer.normalizer = normalizers.Sequence(steps)
    ends = [decoders.Replace(marker, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(ends + [decoders.Strip(" ", 1, 0)] * model.add_dummy_prefix)
    return tokenizer


class PieceCodec:
    """Encodes and decodes texts, and compares the ids with those of the sentencepiece library."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as source:
            data = source.read()
        model = parse_model(data)
        self.tokenizer = build_tokenizer(model)
        marker = SPACE if model.escape_spaces else " "
        self._piece_bytes = {
            i: bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(marker, " ").encode()
            for i, (piece, _, kind) in enumerate(model.pieces)
        }
        self._prefix = " " if model.add_dummy_prefix else ""
        self._library = SentencePieceProcessor(model_proto=data)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts; the tokenizer spreads them over its threads."""
        return [np.array(code.ids, np.int32) for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def same_as_library(self, texts: list[str], ids: list[np.ndarray]) -> list[bool]:
        """Whether the sentencepiece library gives each text these ids."""
        return [self._library.encode(text) == own.tolist() for text, own in zip(texts, ids, strict=True)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each sequence: its pieces in a row.

        The tokenizer decodes sequences with unknown ids or with bytes that are no text.
        """
        out = []
        for sequence in ids:
            try:
                out.append(b"".join(map(self._piece_bytes.__getitem__, sequence.tolist())).decode().removeprefix(self._prefix))
            except (KeyError, UnicodeDecodeError):
                out.append(self.tokenizer.decode(sequence.tolist(), skip_special_tokens=False))
        return out


@cache
def codec(model_file: str) -> PieceCodec:
    """One codec a Python worker and model, as building one takes seconds."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and ``same_as_library`` for every document, and with ``decode`` the text that the ids give.

    ``same_as_library`` is false for documents that the sentencepiece library
    encodes otherwise.  Null and empty texts have no ids and give an empty text.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec(path)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at : at + 128]
                texts = part["text"].tolist()
                ids = pieces.encode(texts)
                out = {"doc_id": part["doc_id"].array, "ids": ids, "same_as_library": pieces.same_as_library(texts, ids)}
                yield pd.DataFrame(out | ({"decoded": pieces.decode(ids)} if decode else {}))

    texts = keyed_texts(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = id_texts(texts).mapInPandas(encode, "doc_id string, ids array<int>, same_as_library boolean" + ", decoded string" * decode)
    return typed_ids(encoded, docs, id_col)


def decode_ids(ids: str, model_file: str | None = None):
    """Column with the text of a column of ids; null ids give an empty text."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = codec(path)
        for batch in batches:
            out: list[str] = []
            for at in range(0, len(batch), 256):
                out += pieces.decode([np.asarray([] if x is None else x, np.int64) for x in batch.iloc[at : at + 256]])
            yield pd.Series(out, dtype="object")

    return decode(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again: counts, a checksum of the ids, and one of the decoded text."""
    return encode_texts(corpus_table(spark, data_dir, "documents"), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        F.xxhash64("ids").alias("ids_hash"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
        "same_as_library",
    )
