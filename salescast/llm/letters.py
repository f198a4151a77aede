"""Texts as arrays of letters, for models on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Characters that a task turns into arrays at once.
PORTION = 1 << 20
#: One odd factor for each place of an n-gram; n-grams are compared by the sum of their letters times these, modulo 2^64.
_FACTORS = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(16)]


@cache
def _folding(digits: bool) -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is none."""
    table = np.full(0x110000, 32, np.uint32)
    for start, end in ((0, 0xD800), (0xE000, 0x110000)):
        for code, char in enumerate(map(chr, range(start, end)), start):
            if char.isalpha() or (digits and char.isdigit()):
                lower = char.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(texts: list[str], digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts' lower-case letters in one array, and where each text starts.
    Anything between two words is one blank, and each text begins with one."""
    joined = " ".join(["", *texts])
    codes = _folding(digits)[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep[starts[:-1][starts[:-1] < len(codes)]] = True
    place = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep], place[np.minimum(starts, len(codes))]


def ngram_hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For n from 0 to ``longest``, a hash of the n letters that end at each
    place; places before the array's start count as 0."""
    wide = codes.astype(np.uint64)
    out = [np.zeros(len(codes), np.uint64)]
    for n in range(longest):
        longer = out[-1].copy()
        longer[n:] += wide[: max(len(wide) - n, 0)] * _FACTORS[n]
        out.append(longer)
    return out


def portions(batches: Iterator[pa.RecordBatch], characters: int = PORTION) -> Iterator[tuple[list[int], list[str | None]]]:
    """(id, text) rows in lists of about so many characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(key)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= characters:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
