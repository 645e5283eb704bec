"""Fingerprints that compare documents the way a compressor would.

A text is parsed into Lempel-Ziv phrases: each phrase is the longest one met
before plus one symbol.  Texts that a compressor would find alike share many
phrases, so the smallest hashes of the phrase set give a short signature whose
overlap estimates that likeness.

Symbols are words, and single characters wherever there is no space for long, as
in scripts without spaces.  So an edit changes the phrases around it only.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNATURE_SIZE = 64
LONG_WORDS = 16


def _symbols(text: str) -> list[str]:
    symbols: list[str] = []
    for word in text.split(" "):
        if len(word) < LONG_WORDS:
            symbols.append(word)
        else:
            symbols += word
    return symbols


def phrases(text: str) -> set[str]:
    """The dictionary that a Lempel-Ziv parse of the text builds."""
    known: set[str] = set()
    phrase = ""
    for symbol in _symbols(text) if text else ():
        phrase += symbol
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def text_fingerprint(text: str, size: int = SIGNATURE_SIZE) -> str:
    """The ``size`` smallest phrase hashes, ascending, as base64 of little-endian 32-bit integers."""
    known = phrases(text)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, known), "<u4", len(known))
    hashes.sort()
    return base64.b64encode(np.unique(hashes[: 2 * size])[:size].tobytes()).decode("ascii")


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column.

    Equal texts have equal fingerprints wherever they stand.  Null and empty
    texts give the empty string.
    """

    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(text_fingerprint)

    return compute(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def fingerprint_likeness(a: str, b: str, size: int = SIGNATURE_SIZE) -> float:
    if a == b:
        return 1.0
    both = np.frombuffer(base64.b64decode(a) + base64.b64decode(b), "<u4").copy()
    both.sort()
    again = both[1:] == both[:-1]
    distinct = np.arange(1, len(both) + 1)
    distinct[1:] -= np.cumsum(again)
    return float(np.count_nonzero(again & (distinct[1:] <= size)) / min(size, distinct[-1]))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated share of common phrases of two fingerprints, from 0 to 1.

    Of the smallest hashes of both sets together, the share that both hold.
    Two empty texts are alike (1); an empty and another one are not (0).
    """

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype="float64")

    return compare(left, right)
