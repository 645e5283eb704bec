"""Neighbours, evidence and calibration of toxicity scores, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np

from lapsekit.llm import toxicity
from tests.llm.helpers import words

VOCABULARY = words(7, 300)


def made_up_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(VOCABULARY[:20], k=8) + rng.choices(VOCABULARY, k=rng.randint(0, 40))) for _ in range(n)]


def test_neighbours_are_those_of_all_whole_vectors():
    texts, queries = made_up_texts(400, 1), made_up_texts(70, 2) + ["unseenword", VOCABULARY[0]]
    features = toxicity.TextFeatures([])
    index = toxicity.ExampleIndex([], [(i, i % 2, *features.count(t)) for i, t in enumerate(texts)], 0.0)
    counts = [Counter(t.split()) for t in texts]
    held = Counter(w for c in counts for w in c)

    def unit(count: Counter) -> dict[str, float]:
        weights = {w: (1 + math.log(n)) * math.log(401 / max(1, held[w])) for w, n in count.items()}
        length = math.sqrt(sum(v * v for v in weights.values())) or 1.0
        return {w: v / length for w, v in weights.items()}

    examples = [unit(c) for c in counts]
    for query, (places, cosines) in zip(queries, index.nearest([features.count(q) for q in queries]), strict=True):
        own = unit(Counter(query.split()))
        exact = np.array([sum(v * e.get(w, 0.0) for w, v in own.items()) for e in examples])
        best = np.sort(exact[exact > 1e-5])[::-1][: toxicity.NEIGHBOURS]
        np.testing.assert_allclose(cosines, best, atol=2e-5)
        np.testing.assert_allclose(exact[index.ids[places]], cosines, atol=2e-5)


def test_every_text_with_words_has_evidence_and_scores_match_shares(spark):
    rng = random.Random(3)
    marked = [rng.random() < 0.3 for _ in range(1500)]
    texts = [t + " blockhead" * m for t, m in zip(made_up_texts(1500, 4), marked, strict=True)]
    toxic = [int(m and rng.random() < 0.8) for m in marked]  # a fifth of the marked texts is harmless
    docs = spark.createDataFrame([*enumerate(texts), (1500, None), (1501, " 12 ")], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    scored = toxicity.score_texts(docs, toxicity.fit_examples(docs, labels)).orderBy("doc_id").collect()
    assert all(r["evidence"] for r in scored[:1500]) and not any(r["evidence"] for r in scored[1500:])
    scores = np.array([r["score"] for r in scored[:1500]])
    assert abs(scores[marked].mean() - 0.8) < 0.1 and scores[~np.array(marked)].mean() < 0.05
