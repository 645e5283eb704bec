"""Fingerprints of texts without spaces."""

import random

from lapsekit.llm.phrase_fingerprint import fingerprint_likeness, phrases, text_fingerprint
from tests.llm.helpers import words


def test_an_inserted_character_leaves_most_phrases_alone():
    # Made-up text: random words of Chinese characters without spaces.
    rng = random.Random(4)
    vocabulary = ["".join(chr(rng.randint(0x4E00, 0x4FFF)) for _ in range(rng.randint(1, 3))) for _ in range(300)]
    text = "".join(rng.choices(vocabulary, k=1500))
    edited = text[:20] + "新" + text[20:]
    a, b = phrases(text), phrases(edited)
    assert len(a & b) / len(a | b) > 0.7
    assert fingerprint_likeness(text_fingerprint(text), text_fingerprint(edited)) > 0.6


def test_a_long_stretch_leaves_the_words_around_it_alone():
    text = " ".join(words(1, 400))
    a, b = phrases(text), phrases(text + " " + "x" * 8000)
    assert a <= b
