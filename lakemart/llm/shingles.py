"""Hashed words and word shingles of a text, as numpy arrays.

Words are runs of anything but ASCII white space, after A-Z became a-z.
Hashes have 64 bits, so two different shingles of one pair of documents
collide with a chance near 1e-13.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

U64 = np.uint64
#: Odd multiplier and shifts of the 64-bit finalizer used by ``mix``.
_MIX = (U64(0xFF51AFD7ED558CCD), U64(0xC4CEB9FE1A85EC53))
_SHIFT = U64(33)
_STEP = U64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no new collisions)."""
    values = values ^ (values >> _SHIFT)
    values = values * _MIX[0]
    values = values ^ (values >> _SHIFT)
    values = values * _MIX[1]
    return values ^ (values >> _SHIFT)


def words(text: str | None) -> list[bytes]:
    """The words of a text; none for a null text."""
    # bytes.lower() and bytes.split() know ASCII only, which is the definition
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One stable 64-bit hash per word."""
    column = np.empty(len(tokens), dtype=object)
    column[:] = tokens
    return pd.util.hash_array(column, categorize=False) if tokens else np.zeros(0, U64)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(hashes):
        return np.zeros(0, U64)
    width = min(size, len(hashes))
    total = np.full(len(hashes) - width + 1, U64(width))
    for i in range(width):
        total = total * _STEP + hashes[i : len(hashes) - width + 1 + i]
    return mix(total)


def signed(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed longs."""
    return np.ascontiguousarray(values).view(np.int64)
