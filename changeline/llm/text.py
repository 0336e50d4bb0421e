"""Vectorised word splitting and rolling hashes shared by the corpus jobs.

A word is a maximal run of characters other than space and U+0009..U+000D.
All of those are single bytes in UTF-8, so texts are split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << int(n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every span: equal spans have equal hashes."""
    up, down = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts, as offsets into their joined bytes."""

    data: bytes
    text: np.ndarray  # index of each word's text
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the total at the end

    def hashes(self) -> np.ndarray:
        codes = _BYTE_CODES[np.frombuffer(self.data, np.uint8)]
        return span_hashes(codes, self.start, self.end)


def split_words(texts: list[bytes]) -> Words:
    """Split every text into words; the joining newline never joins two."""
    data = b"\n".join(texts) + b"\n"
    inside = np.concatenate(([False], ~_SPACE[np.frombuffer(data, np.uint8)]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    first = np.searchsorted(start, offsets)
    return Words(data, np.repeat(np.arange(len(texts)), np.diff(first)), start, end, first)


def encode(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def byte_batches(texts: list[bytes], most: int = 1_500_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``most`` bytes together."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield begin, i
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)
