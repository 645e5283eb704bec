"""Align the tokens that two tokenizers give the same text.

Both sequences are strung together as bytes.  Offsets at which a token of each
ends are the common keys of two dictionaries from end offset to position, and
cut the sequences into groups of equal bytes.  Within a group, tokens whose
bytes overlap are linked.  How often two ids are linked over the whole corpus
tells which token of one vocabulary stands for which of the other.

The first tokenizer is a byte-level BPE read from a ``tokenizers`` file, the
second a SentencePiece model.  Neither has tokens that run from a word on into
the space behind it, so each distinct word of a batch is encoded and aligned
once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lapsekit.llm.tables import corpus_table, id_texts, keyed_texts, typed_ids
from lapsekit.session import scratch_path

BYTE_BPE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHARS_AT_ONCE, WORDS_AT_ONCE = 8 << 20, 1 << 13
MAX_SHARED_PAIRS = 1_000_000
# How the byte-level BPE cuts a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def spaced_words(text: str) -> list[str]:
    """The text, with one more space before it, cut where both tokenizers cut; each word has lost the space it begins with.

    Such a cut lies before a single space between a non-space and the first letter of a word.
    """
    words = text.split(" ")
    if "" not in words and not any(map(str.isspace, [w[0] for w in words[1:]])):
        return words
    out = words[:1]
    for before, word in zip(words, words[1:]):
        if before and word and not word[0].isspace():
            out.append(word)
        else:
            out[-1] += " " + word
    return out


def byte_level_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Bytes and id of every mergeable token of a byte-level BPE file.

    Such a file writes printable bytes as themselves and the rest as the characters from 256 on.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        model = json.load(source)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids must follow the order of merges")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    learnt = set(merged)
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if len(t) == 1 or i in learnt}


@dataclass
class AlignedWords:
    """Distinct words of a batch; ``links`` holds the linked id pairs of all of them, one word after the other."""

    counts: np.ndarray  # a row a word: tokens of both kinds, groups, links, and whether both give the word's bytes
    groups: list[str]  # as text; empty where not asked for
    links: np.ndarray  # first id * 2^32 + second id


class Aligner:
    def __init__(self, byte_bpe_file: str, piece_file: str):
        ranks = byte_level_ranks(byte_bpe_file)
        self._first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._first_sizes[list(ranks.values())] = list(map(len, ranks))
        self._second = SentencePieceProcessor(model_file=piece_file)
        pieces = self._second
        self._second_bytes = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())
        ]
        self._second_sizes = np.array(list(map(len, self._second_bytes)))
        most = max(len(self._first_sizes), len(self._second_bytes))
        self._names = np.array([[f"{i}{separator}" for i in range(most)] for separator in ",|;\n"], object)

    def words(self, words: list[str], with_groups: bool = True) -> AlignedWords:
        """Align distinct words, some thousand at a time, to bound the memory of their tokens."""
        parts = [self._align(with_groups, words[at : at + WORDS_AT_ONCE]) for at in range(0, max(1, len(words)), WORDS_AT_ONCE)]
        return AlignedWords(np.concatenate([p.counts for p in parts]), [g for p in parts for g in p.groups], np.concatenate([p.links for p in parts]))

    def _encode_first(self, words: list[str]) -> list[int]:
        """The byte-level BPE's ids of all words, each with a space before it."""
        if all(w and not w[0].isspace() for w in words):  # then it cuts before each of these spaces
            return self._first.encode_ordinary("".join([" " + w for w in words]))
        return [i for w in words for i in self._first.encode_ordinary(" " + w)]

    def _align(self, with_groups: bool, words: list[str]) -> AlignedWords:
        """Align words that are strung together as one sequence of bytes."""
        second = self._second.encode(words, num_threads=1)
        # The byte-level BPE never changes a text, the other one may.
        usable = np.ones(len(words), bool)
        piece = self._second_bytes.__getitem__
        if b"".join(map(piece, chain.from_iterable(second))) != "".join([" " + w for w in words]).encode():
            usable[:] = [b"".join(map(piece, ids)) == (" " + w).encode() for w, ids in zip(words, second, strict=True)]
            second = [ids if good else [] for ids, good in zip(second, usable, strict=True)]
        good_words = words if usable.all() else [w for w, good in zip(words, usable, strict=True) if good]
        a, b = np.array(self._encode_first(good_words), np.int64), np.array(list(chain.from_iterable(second)), np.int64)
        a_ends, b_ends = np.cumsum(self._first_sizes[a]), np.cumsum(self._second_sizes[b])
        n_b = np.fromiter(map(len, second), np.int64, len(second))
        word_ends = np.concatenate(([0], b_ends))[np.cumsum(n_b)]
        n_a = np.diff(np.searchsorted(a_ends, word_ends, side="right"), prepend=0)

        behind_a, behind_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1), strict=True)) for ends in (a_ends, b_ends))
        common = sorted(behind_a.keys() & behind_b.keys())
        a_cuts, b_cuts = (np.fromiter(map(behind.__getitem__, common), np.int64, len(common)) for behind in (behind_a, behind_b))
        # Between two neighbouring ends of either kind lies the overlap of one linked pair.
        is_end = np.zeros((2, word_ends[-1] + 1 if len(words) else 1), np.int64)
        is_end[0, a_ends], is_end[1, b_ends] = 1, 1
        ends = np.flatnonzero(is_end.any(axis=0))
        at_a, at_b = (np.cumsum(is_end, axis=1) - is_end)[:, ends]  # tokens that end before
        n_groups, n_links = (np.diff(np.searchsorted(x, word_ends, side="right"), prepend=0) for x in (np.array(common), ends))
        return AlignedWords(
            np.column_stack((n_a, n_b, n_groups, n_links, usable)).astype(np.int64), self._group_texts(a, b, a_cuts, b_cuts, n_b) if with_groups else [], a[at_a] << 32 | b[at_b]
        )

    def _group_texts(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, n_b: np.ndarray) -> list[str]:
        """The groups of each word as text; the cuts say behind how many ids each group ends."""
        a_closed, b_closed = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)  # numbers of separators
        a_closed[a_cuts - 1], b_closed[b_cuts - 1] = 1, 2
        b_closed[np.cumsum(n_b)[n_b > 0] - 1] = 3
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + np.repeat(b_cuts - np.diff(b_cuts, prepend=0), np.diff(a_cuts, prepend=0))] = self._names[a_closed, a]
        out[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = self._names[b_closed, b]
        texts = iter("".join(out.tolist()).split("\n"))
        return [next(texts) if n else "" for n in n_b.tolist()]


@cache
def aligner(byte_bpe_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_bpe_file, piece_file)


def _aligned_slices(batches: Iterator[pd.DataFrame], files: tuple[str, str], with_groups: bool = True) -> Iterator[tuple[pd.DataFrame, AlignedWords, list[np.ndarray]]]:
    """Some million characters at a time: the rows, their distinct words, and which words each text has.

    Texts that can't be aligned are left without words.
    """
    align_words = aligner(*files).words
    for batch in batches:
        ends = np.cumsum(batch["text"].map(len).to_numpy())
        for _, part in batch.groupby(ends // CHARS_AT_ONCE, sort=False):
            split = [spaced_words(t) if t else [] for t in part["text"]]
            distinct = list(set().union(*split))
            number = dict(zip(distinct, range(len(distinct)), strict=True)).__getitem__
            words = align_words(distinct, with_groups)
            usable = words.counts[:, 4] == 1
            own = [np.fromiter(map(number, s), np.int64, len(s)) for s in split]
            yield part, words, [x if usable[x].all() else x[:0] for x in own]


def count_links(texts: DataFrame, files: tuple[str, str]) -> DataFrame:
    """How often two ids are linked in all ``texts``: ``pair`` (first id * 2^32 + second id), ``n``, and ``best``.

    ``best`` marks the pairs that no other pair with the same second id exceeds.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words, own in _aligned_slices(batches, files, with_groups=False):
            times = np.bincount(np.concatenate(own), minlength=len(words.counts))
            pairs, place = np.unique(words.links, return_inverse=True)
            n = np.bincount(place, weights=np.repeat(times, words.counts[:, 3]), minlength=len(pairs)).astype(np.int64)
            yield pd.DataFrame({"pair": pairs[n > 0], "n": n[n > 0]})

    counted = texts.select("text").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.withColumn("best", F.col("n") == F.max("n").over(W.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))))


def align_documents(
    docs: DataFrame,
    path: str,
    byte_bpe_file: str | None = None,
    piece_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_shared_pairs: int = MAX_SHARED_PAIRS,
) -> DataFrame:
    """Align all texts, and store link counts and results below ``path``.

    One row per document: ``doc_id``; ``n_a`` and ``n_b``, its tokens of both
    kinds; ``n_groups``; ``n_links``; ``n_best``, its links whose pair of ids is
    the most frequent one for the second id; ``count_sum``, the corpus-wide
    counts of all its links; and ``groups_sha256``, a digest of the groups as
    ``a1,a2|b1;a3|b2``.

    Texts are encoded with a space before them, and control strings within them
    count as text.  Null and empty texts, and those that a tokenizer doesn't
    give back byte for byte, have zeros and an empty digest, and their links
    aren't counted.  Repeated rows are all kept.

    Tasks get the counts of at most ``max_shared_pairs`` frequent pairs;
    those of all others are joined to the documents that have them.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_bpe_file or os.path.join(folder, BYTE_BPE_FILE), piece_file or os.path.join(folder, PIECE_FILE)
    spark = docs.sparkSession
    texts = id_texts(keyed_texts(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    count_links(texts, files).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    frequent = (
        links.groupBy("n").count().withColumn("pairs", F.sum("count").over(W.orderBy(F.desc("n"))))  # one row a count
        .where(F.col("pairs") <= max_shared_pairs).agg(F.min("n")).first()[0]
    )
    shared = links.where(F.col("n") >= frequent).toPandas().sort_values("pair") if frequent else pd.DataFrame({"pair": [], "n": [], "best": []})
    known = spark.sparkContext.broadcast((shared["pair"].to_numpy(np.int64), shared["n"].to_numpy(np.int64), shared["best"].to_numpy(np.int64)))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, n, best = known.value
        for part, words, own in _aligned_slices(batches, files):
            place = np.minimum(np.searchsorted(pairs, words.links), max(0, len(pairs) - 1))
            found = pairs[place] == words.links if len(pairs) else np.zeros(len(words.links), bool)
            edges = np.concatenate(([0], np.cumsum(words.counts[:, 3])))
            sums = [np.concatenate(([0], np.cumsum(np.where(found, x[place], 0) if len(pairs) else found))) for x in (best, n)]
            of_word = np.column_stack((words.counts[:, :4], *(s[edges[1:]] - s[edges[:-1]] for s in sums)))
            missing = np.concatenate(([0], np.cumsum(~found)))
            rare = missing[edges[1:]] > missing[edges[:-1]]
            rows, others, digests = [], [], []
            for x in own:
                rows.append(of_word[x].sum(axis=0))
                spans = [slice(edges[w], edges[w + 1]) for w in x[rare[x]].tolist()]
                others.append(np.concatenate([words.links[s][~found[s]] for s in spans]) if spans else np.zeros(0, np.int64))
                digests.append(hashlib.sha256(";".join([words.groups[w] for w in x.tolist()]).encode()).hexdigest() if len(x) else "")
            columns = dict(zip(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"), np.array(rows).T, strict=True))
            yield pd.DataFrame({"doc_id": part["doc_id"].array, **columns, "groups_sha256": digests, "others": others})

    fields = "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, others array<long>"
    texts.mapInPandas(digest, fields).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/documents")
    aligned = spark.read.parquet(f"{path}/documents")
    rest = (
        aligned.select("row", F.explode("others").alias("pair")).join(links, "pair")
        .groupBy("row").agg(F.sum("n").alias("more_count"), F.sum(F.col("best").cast("long")).alias("more_best"))
    )
    return typed_ids(aligned, docs, id_col).join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of all documents."""
    return align_documents(corpus_table(spark, data_dir, "documents"), scratch_path(spark, "alignment"))
