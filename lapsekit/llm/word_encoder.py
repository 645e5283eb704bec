"""Encode texts by encoding each distinct word once.

Where a tokenizer treats words independently, the ids of a text are those of
its words strung together.  Natural text repeats its words, so looking them up
is many times faster than running the tokenizer over every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any


class WordEncoder:
    """``encode_words`` gives the ids of each word as little-endian unsigned 32-bit integers; ``split`` cuts a text into words.

    ``encode_words`` may give anything else that ``join`` puts together for a text, such as counts and ``sum``.

    The first ``max_words`` words or so are remembered.  Words that come later are encoded
    in every batch that has them, which costs time but never changes a result.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Any]],
        split: Callable[[str], list[str]],
        max_words: int = 500_000,
        join: Callable[[Iterable[Any]], Any] = b"".join,
    ):
        self._encode_words, self._split, self._max_words, self._join = encode_words, split, max_words, join
        self._known: dict[str, Any] = {}

    def encode(self, texts: Sequence[str]) -> list[Any]:
        """The ids of each text, in the same form as those of words."""
        split = [self._split(text) for text in texts]
        new = list(set().union(*split).difference(self._known))
        self._known.update(zip(new, self._encode_words(new), strict=True))
        known = self._known.__getitem__
        encoded = [self._join(map(known, words)) for words in split]
        if len(self._known) > self._max_words:
            for word in new:
                del self._known[word]
        return encoded
