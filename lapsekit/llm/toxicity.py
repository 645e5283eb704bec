"""Score texts for toxicity by their nearest labelled examples.

A text is a TF-IDF vector of all its words, together with its marks: word
beginnings and whole words that training finds more often in toxic examples.
Marks carry most of the length of a vector that has any, so that a few insults
count in a long text.  A text is scored by the votes of the examples nearest to
it in cosine, weighted by their similarity, which also serve as evidence; a
curve fitted to the examples' own votes turns these into chances.  The search
is exact: common words are multiplied out for many texts at once; for all other
features an inverted index keeps the largest weight in every block of examples,
and blocks that cannot hold a nearer example are skipped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.tables import corpus_table, id_texts, keyed_texts, typed_ids

MAX_EXAMPLES = 4_000
MAX_MARKS = 5_000
MIN_EVIDENCE = 24.0
MIN_EVIDENCE_SHARE = 0.25
MIN_LIFT = 3.0
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5
MARK_SHARE = 0.9
BLOCK, TEXTS_AT_ONCE = 64, 64
COMMON = 0.02
ROUNDING = 2e-5
WORD = np.uint64(1 << 63)
_words = re.compile(r"[^\W\d_]+").findall


def word_marks(word: str) -> list[str]:
    """The word itself, closed by a space, and its beginnings of 3 to 8 letters."""
    return [word + " "] + [word[:n] for n in range(3, min(8, len(word)) + 1)]


class TextFeatures:
    """Counts the words of a text and its marks, which are named by their position in ``marks``."""

    def __init__(self, marks: list[str]):
        self._numbers = {m: i for i, m in enumerate(marks)}
        self._openings = {m[:3].rstrip(" ") for m in marks}
        self._of_word: dict[str, list[int]] = {}

    def forget(self) -> None:
        self._of_word.clear()

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Keys (mark numbers, then hashes of words, all of which have the top bit) and how often each occurs."""
        words = Counter(_words(text.lower()))
        marks: dict[int, int] = {}
        for word in [w for w in words if w[:3] in self._openings]:  # few words open like a mark
            own, n = self._of_word.get(word), words[word]
            if own is None:
                if len(self._of_word) > 200_000:
                    self._of_word.clear()
                own = self._of_word[word] = [self._numbers[m] for m in word_marks(word) if m in self._numbers]
            for m in own:
                marks[m] = marks.get(m, 0) + n
        size = len(marks) + len(words)
        keys = np.fromiter(chain(marks, map(xxhash.xxh3_64_intdigest, words)), np.uint64, size)
        keys[len(marks) :] |= WORD
        return keys, np.fromiter(chain(marks.values(), words.values()), float, size)


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start up to its end, and the length of each span."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum()), sizes


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors in a block-max inverted index."""

    def __init__(self, marks: list[str], examples: list[tuple[int, int, np.ndarray, np.ndarray]], background: float):
        """``examples`` are ids, labels, feature keys and their counts; texts without words get the vote ``background``."""
        self.features, self.background = TextFeatures(marks), background
        self.slope, self.shift = None, 0.0
        n = len(examples)
        own = np.repeat(np.arange(n), [len(e[2]) for e in examples])
        self._keys, numbers, held = np.unique(np.concatenate([e[2] for e in examples] or [np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
        self._n_marks = int(np.searchsorted(self._keys, WORD))
        self._idf = np.log((n + 1) / np.append(held, 1))  # the last one is for words that no example holds
        counts = np.concatenate([e[3] for e in examples] or [np.zeros(0)])
        weights = self._unit(numbers, counts, own, n)

        # Examples that share their strongest mark or else their strongest common word lie together, so few blocks are near a text.
        common = held >= max(2, COMMON * n)
        telling = np.where((numbers < self._n_marks) | common[numbers], weights, 0.0)
        by_strength = np.lexsort((numbers, -telling, own))
        firsts = by_strength[np.unique(own[by_strength], return_index=True)[1]]
        strongest = np.full(n, -1)
        strongest[own[firsts]] = numbers[firsts]
        order = np.argsort(strongest, kind="stable")
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        self.ids = np.array([examples[i][0] for i in order], np.int64)
        self.labels = np.array([examples[i][1] for i in order], float)

        # Common features have a row of weights each, and -1 stands for all others.
        self._rows = np.append(np.where(common, np.cumsum(common) - 1, -1), -1)
        self._common = np.zeros((int(common.sum()), n), np.float32)
        at, rows = place[own], self._rows[numbers]
        self._common[rows[rows >= 0], at[rows >= 0]] = weights[rows >= 0]

        # Postings of the others by feature and place; an entry is the part of a feature's postings that lies in one block.
        rare = np.flatnonzero(rows < 0)
        rare = rare[np.lexsort((at[rare], numbers[rare]))]
        self._at, self._weights = at[rare].astype(np.int32), weights[rare].astype(np.float32)
        n_blocks = n // BLOCK + 1
        parts, starts = np.unique(numbers[rare] * n_blocks + self._at // BLOCK, return_index=True)
        self._starts = np.append(starts, len(rare)).astype(np.int32)
        self._blocks = (parts % n_blocks).astype(np.int32)
        self._largest = np.maximum.reduceat(self._weights, starts) if len(starts) else self._weights
        self._entries = np.searchsorted(parts // n_blocks, np.arange(len(self._keys) + 2))

    def _unit(self, numbers: np.ndarray, counts: np.ndarray, own: np.ndarray, n: int) -> np.ndarray:
        """Weights of ``n`` texts' features: marks and words each of unit length, joined so that marks carry their share."""
        weights = (1 + np.log(counts)) * self._idf[numbers]
        is_mark = numbers < self._n_marks
        lengths = np.sqrt(np.bincount(2 * own + is_mark, weights**2, minlength=2 * n)).reshape(n, 2)
        share = np.where(lengths[:, 1] > 0, MARK_SHARE, 0.0)
        scale = np.sqrt(np.column_stack((1 - share, share))) / np.where(lengths > 0, lengths, 1.0)
        return weights * scale[own, is_mark.astype(int)]

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS, without: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the features of each text, places and cosines of the ``k`` nearest examples, nearest first.

        ``without`` names an example for each text that isn't its neighbour.
        """
        sizes = [len(keys) for keys, _ in texts]
        own, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
        keys = np.concatenate([keys for keys, _ in texts])
        numbers = np.searchsorted(self._keys, keys)
        numbers[self._keys[np.minimum(numbers, len(self._keys) - 1)] != keys] = len(self._keys)
        weights = self._unit(numbers, np.concatenate([counts for _, counts in texts]), own, len(texts))
        rows = self._rows[numbers]
        queries = np.zeros((len(texts), len(self._common)), np.float32)
        queries[own[rows >= 0], rows[rows >= 0]] = weights[rows >= 0]
        for i, cosines in enumerate(queries @ self._common):
            rare = np.flatnonzero(rows[ends[i] - sizes[i] : ends[i]] < 0) + ends[i] - sizes[i]
            skipped = slice(0, 0) if without is None else self.ids == without[i]
            cosines[skipped] = 0
            yield self._with_rare(cosines, numbers[rare], weights[rare], k, skipped)

    def _with_rare(self, cosines: np.ndarray, numbers: np.ndarray, weights: np.ndarray, k: int, skipped: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest, given the cosines that common features make and the other features of the text."""

        def least() -> float:
            return np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0

        entries, sizes = _spans(self._entries[numbers], self._entries[numbers + 1])
        if len(entries):
            weights, blocks = np.repeat(weights, sizes), self._blocks[entries]
            starts = np.arange(0, len(cosines), BLOCK)
            bound = np.maximum.reduceat(cosines, starts) + np.bincount(blocks, weights * self._largest[entries], minlength=len(starts))
            near = bound[blocks] >= least() - ROUNDING
            at, sizes = _spans(self._starts[entries[near]], self._starts[entries[near] + 1])
            cosines = cosines + np.bincount(self._at[at], np.repeat(weights[near], sizes) * self._weights[at], minlength=len(cosines))
            cosines[skipped] = 0
        found = np.flatnonzero(cosines >= max(least() - ROUNDING, ROUNDING / 4))
        near_ones = np.round(cosines[found].astype(float), 5)  # so that ties don't depend on the order of additions
        order = np.lexsort((self.ids[found], -near_ones))[:k]
        return found[order], near_ones[order]

    def votes(self, texts: list[str], without: list[int] | None = None) -> Iterator[tuple[float, list[int]]]:
        """For each text, the share of toxic examples among the nearest, weighted by cosine, and the ids of those that voted."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            counted = [self.features.count(t) for t in texts[start : start + TEXTS_AT_ONCE]]
            if not len(self._keys):
                yield from ((self.background, []) for _ in counted)
                continue
            for at, cosines in self.nearest(counted, without=without and without[start : start + TEXTS_AT_ONCE]):
                vote = (cosines @ self.labels[at] + PRIOR_WEIGHT * self.background) / (cosines.sum() + PRIOR_WEIGHT)
                yield float(vote), self.ids[at].tolist()

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve that turns votes into chances, with Platt's smoothed targets."""
        toxic = labels.sum()
        target = np.where(labels > 0, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
        inputs, curve = np.column_stack((votes, np.ones(len(votes)))), np.zeros(2)
        for _ in range(100):
            chance = 1 / (1 + np.exp(-inputs @ curve))
            slope = inputs.T @ (target - chance) - 1e-3 * curve
            step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope)
            curve += step / max(1.0, np.abs(step).max() / 2)
        self.slope, self.shift = max(0.0, float(curve[0])), float(curve[1])

    def scores(self, texts: list[str]) -> Iterator[tuple[float, list[int]]]:
        """For each text, the estimated chance that it is toxic, and the ids of the examples that voted."""
        for vote, voters in self.votes(texts):
            yield (vote if self.slope is None else 1 / (1 + math.exp(-self.slope * vote - self.shift))), voters


def held_out(doc_id: str | Column) -> Column:
    """A fixed fifth of all ids, never trained on."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(F.encode(c.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Learn from labelled documents outside the held-out fifth.

    At most ``max_examples`` labelled rows, chosen by a hash of their id, are
    read; this bounds the index that every task gets.  Equal texts count once,
    as toxic if any copy is labelled so.  Rows without label or text are left
    out.  With no usable row at all every text scores 0.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    )
    examples = (
        keyed_texts(docs).where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
        .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id").checkpoint()
    )
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not toxic or not clean:
        return ExampleIndex([], [], float(toxic > 0))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                seen.update((m, label) for m in {m for w in set(_words(text.lower())) for m in word_marks(w)})
            yield pd.DataFrame([(m, y, n) for (m, y), n in seen.items()], columns=["mark", "toxic", "n"])

    n = F.col("clean") + F.col("toxic")
    rate = toxic / (clean + toxic)
    evidence = 2 * (  # log-likelihood ratio against the share of toxic examples
        F.col("toxic") * F.log(F.col("toxic") / n / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - rate))).otherwise(0.0)
    )
    # Few toxic examples can't give much evidence, so the bar is a share of what a mark of them all would have.
    bar = min(MIN_EVIDENCE, MIN_EVIDENCE_SHARE * -2 * toxic * math.log(rate))
    chosen_marks = (
        examples.select("text", "toxic").mapInPandas(count, "mark string, toxic int, n long")
        .groupBy("mark").agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"), F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"))
        .where((F.col("toxic") > 0) & (F.col("toxic") / n >= F.least(F.lit(MIN_LIFT * rate), F.lit(0.5 + rate / 2))))
        .withColumn("evidence", evidence).where(F.col("evidence") >= bar)
        .orderBy(F.desc("evidence"), "mark").limit(MAX_MARKS)
        .select("mark").collect()
    )
    marks = [r["mark"] for r in chosen_marks]
    features = TextFeatures(marks)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features.count(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "toxic": batch["toxic"].array, "keys": [k.tobytes() for k, _ in found], "counts": [n.tobytes() for _, n in found]})

    rows = examples.select("doc_id", "toxic", "text").mapInPandas(vectors, "doc_id long, toxic int, keys binary, counts binary").orderBy("doc_id").collect()
    found = [(r["doc_id"], r["toxic"], np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["counts"])) for r in rows]
    unmarked = [label for _, label, keys, _ in found if not len(keys) or keys.min() >= WORD]
    index = ExampleIndex(marks, found, sum(unmarked) / max(1, len(unmarked)))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            of_others = shared.value.votes(batch["text"].tolist(), without=batch["doc_id"].tolist())
            yield pd.DataFrame({"vote": [v for v, _ in of_others], "toxic": batch["toxic"].array})
        shared.value.features.forget()

    own_votes = examples.select("doc_id", "toxic", "text").mapInPandas(votes, "vote double, toxic int").toPandas()
    index.calibrate(own_votes["vote"].to_numpy(), own_votes["toxic"].to_numpy())
    return index


def score_texts(docs: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the voting examples) for every row.

    Texts without words, empty and null ones among them, have no evidence and
    score like the share of toxic examples among the examples without marks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(shared.value.scores(batch["text"].tolist()))
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": [s for s, _ in found], "evidence": [e for _, e in found]})
        shared.value.features.forget()

    texts = keyed_texts(docs, id_col, text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return typed_ids(id_texts(texts).mapInPandas(score, "doc_id string, score double, evidence array<long>"), docs, id_col)


def toxic_score(spark: SparkSession, index: ExampleIndex, text_col: str = "text") -> Column:
    """The score alone, as a column, for filters that keep the rows as they are."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s for s, _ in shared.value.scores(texts.tolist())], dtype="float64")
        shared.value.features.forget()

    return score(F.coalesce(F.col(text_col), F.lit("")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = corpus_table(spark, data_dir, "documents")
    index = fit_examples(docs, corpus_table(spark, data_dir, "labels"))
    return score_texts(docs, index).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
