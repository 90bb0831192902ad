"""Anchors: few positions of a text, chosen by content, of which every long enough passage holds one.

All copies of a passage hold the same anchors, so repeated passages meet at their anchors and most positions of a
corpus never need to be compared.
"""

from __future__ import annotations

import numpy as np

GRAM = 32  # bytes that decide whether a position is an anchor
_BYTE = np.random.default_rng(2).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = [np.uint64(f) for f in np.random.default_rng(3).integers(1 << 61, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of the ``GRAM`` bytes from each position on."""
    hashes, width = _BYTE[data], 1
    while width < GRAM:
        factor = _FACTORS[width.bit_length()]
        hashes = hashes[:-width] * factor + hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    return hashes


def find_anchors(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of ``data``, of which every stretch of ``length`` bytes has one of its own.

    The anchor of a stretch is its smallest gram, the first among equals. For each anchor: its position ``at``, the
    stretches that have it, starting ``low`` to ``high``, ``key``, a hash of its gram, and ``context``, a hash
    of all that those stretches cover and of where the anchor stands in it.
    """
    count = len(data) - length + 1
    if count < 1:
        return {"at": np.zeros(0, np.int64), "low": np.zeros(0, np.int64), "high": np.zeros(0, np.int64),
                "key": np.zeros(0, np.int64), "context": np.zeros(0, np.int64)}
    hashes = gram_hashes(data)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[span - width:span - width + count])
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)  # grows with the stretch's start
    low = np.flatnonzero(np.diff(chosen, prepend=-1))
    high = np.append(low[1:], count) - 1
    at = chosen[low]
    context = (at - low).astype(np.uint64) * _FACTORS[8] + (high - low).astype(np.uint64) * _FACTORS[9]
    for step in range(0, 2 * length, GRAM):  # grams side by side, the last ones flush with the end
        context = (context ^ hashes[np.minimum(low + step, high + length - GRAM)]) * _FACTORS[10]
        context ^= context >> np.uint64(32)
    return {"at": at, "low": low, "high": high, "key": hashes[at].view(np.int64), "context": context.view(np.int64)}
