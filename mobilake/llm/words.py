"""Hashes of words and word shingles, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are worked on at once; numbers made from them take many times the room.
CHUNK_BYTES = 1 << 18
SPACES = b" \t\n\r\x0b\x0c"
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _byte_values() -> np.ndarray:
    """A fixed pseudo-random number for each byte; A-Z share those of a-z."""
    values = np.random.default_rng(20240607).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    return powers(n), powers(n, pow(_BASE, -1, 1 << 64))


POWERS, INVERSES = both_powers(CHUNK_BYTES)  # every Python worker holds them


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of the hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def bounded_parts(text: bytes) -> Iterator[bytes]:
    """The text in parts of bounded length that end at white space wherever there is some."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        cut = max(text.rfind(c, start, start + CHUNK_BYTES) for c in (b" ", b"\n", b"\t")) + 1
        if cut <= start:  # a word longer than a part: up to its end
            found = [p for c in (b" ", b"\n", b"\t") if (p := text.find(c, start + CHUNK_BYTES)) >= 0]
            cut = min(found, default=len(text) - 1) + 1
        yield text[start:cut]
        start = cut
    yield text[start:]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; equal words, A-Z or a-z, have equal hashes."""
    hashes, firsts, before = [], [], 0
    for part in bounded_parts(text):
        data = np.frombuffer(part, np.uint8)
        space = np.r_[True, _IS_SPACE[data], True]
        edge = np.flatnonzero(space[1:] != space[:-1])
        first, end = edge[::2], edge[1::2]
        n = len(data)
        up, down = (POWERS, INVERSES) if n <= len(POWERS) else both_powers(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:n], out=total[1:])
        hashes.append(mix((total[end] - total[first]) * down[first]))
        firsts.append(first + before)
        before += n
    return np.concatenate(hashes), np.concatenate(firsts)


def shingle_hashes(words: np.ndarray, shingle: int) -> np.ndarray:
    """Hash of each run of ``shingle`` word hashes; none if there are fewer words."""
    n = len(words) - shingle + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(shingle):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def joined(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, word hashes, texts' bounds in them) for runs of texts of bounded length."""
    lo = 0
    while lo < len(texts):
        hi, held = lo, 0
        while hi < len(texts) and (hi == lo or held < CHUNK_BYTES):
            held += len(texts[hi] or b"") + 1
            hi += 1
        hashes, first = word_hashes(b"\n".join(t or b"" for t in texts[lo:hi]))
        ends = np.cumsum([len(t or b"") + 1 for t in texts[lo:hi]])
        yield lo, hashes, np.r_[0, np.searchsorted(first, ends)]
        lo = hi
