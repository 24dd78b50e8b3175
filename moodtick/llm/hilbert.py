"""Positions of points on Hilbert curves, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell coordinates on the Hilbert curve through the grid.

    ``cells`` holds one column for each dimension, with values below ``2 ** bits``; dimensions
    times bits must stay below 63. Points whose keys are close lie in close cells.
    """
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of the curve, from the coarsest level down
        low = q - 1
        for axis in x:
            turned = (axis & q) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = top
    while q > 1:
        flips ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys
