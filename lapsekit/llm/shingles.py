"""Word shingles of texts as 64-bit hashes, computed with NumPy a text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PIECE = 1 << 20
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(2024)
_BYTE_VALUES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_IS_SPACE] = 0
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _pieces(data: bytes) -> Iterator[bytes]:
    """Stretches of about a million bytes that end between words, to bound the memory of long texts."""
    at = 0
    while len(data) - at > _PIECE:
        cut = max(data.rfind(c, at, at + _PIECE) for c in (b" ", b"\n"))
        if cut <= at:
            cut = min((i for c in (b" ", b"\n") if (i := data.find(c, at + _PIECE)) >= 0), default=len(data))
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word of the text, in order.

    Words are runs of anything but ASCII white space; A-Z count as a-z.
    """
    found = []
    for piece in _pieces(text.encode("utf-8", "surrogatepass").translate(_LOWER)):
        data = np.frombuffer(piece, np.uint8)
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = _IS_SPACE[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        sizes = np.diff(np.append(starts, len(data)))
        within = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
        powers = np.full(int(sizes.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        values = np.add.reduceat(_BYTE_VALUES[data[starts[0] :]] * powers[within], starts - starts[0])
        found.append(mix(values + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in order; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width))
    for i in range(width):
        total = total * _STEP + words[i : i + n]
    return mix(total)
