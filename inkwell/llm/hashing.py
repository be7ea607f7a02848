"""Stable 64-bit hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np
import pandas as pd

ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of UTF-8 ``text``; words are split at ASCII white space.

    The hashes are the same in every process, so they can meet in a shuffle.
    """
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    out = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return out ^ (out >> np.uint64(32))


def gram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` neighbouring items (empty if there are fewer)."""
    count = len(items) - n + 1
    if count < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * ODD + items[k : k + count]
    return mixed(out)
