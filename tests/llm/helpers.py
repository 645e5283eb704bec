"""Small made-up documents with odd rows, and plain re-implementations to compare with."""

import random
import re

SCHEMA = "doc_id long, text string, shard int, score double, root long"  # the last three clash with columns that operators make


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def odd_documents() -> list[tuple]:
    base = words(1, 200)
    edited = base[:100] + ["changed"] + base[101:]
    texts = [
        " ".join(base), " ".join(edited), " ".join(base), None, "", "   \n\t ", "one", "One", "two words",
        "the " * 300, " ".join(words(2, 60) + base[20:90] + words(3, 40)), "\n".join(words(4, 30)),
        "naïve  ünïcode 日本語 🙂 text", " ".join(words(5, 20_000)), "<|im_end|> a\\b <\\|x",
    ]
    return [(i * 3, t, 1, 0.5, None) for i, t in enumerate(texts)]


def shingles(text: str | None, width: int) -> set[tuple]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({65 + i: 97 + i for i in range(26)}))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def components(sets: dict[int, set], percent: int) -> dict[int, int]:
    """Smallest id that links lead to, by comparing all pairs."""
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and root[i] > root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i], changed = root[j], True
    return root
