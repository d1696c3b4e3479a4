"""Few links that join the same groups as many."""

from __future__ import annotations

import numpy as np


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs, one fewer than members in each group, that connect what a symmetric link matrix connects."""
    left, right = [], []
    waiting = linked.any(axis=1)
    while waiting.any():
        front = [int(waiting.argmax())]
        waiting[front[0]] = False
        while front:
            here = front.pop()
            new = np.flatnonzero(linked[here] & waiting)
            waiting[new] = False
            left += [here] * len(new)
            right += new.tolist()
            front += new.tolist()
    return np.array(left, np.int64), np.array(right, np.int64)
