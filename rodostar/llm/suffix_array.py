"""Suffix arrays of byte strings by two-stage sorting, compared up to a fixed depth."""

from __future__ import annotations

import numpy as np


def windows(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` bytes from each start on, a row each; zeros follow the end of the text."""
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, depth)[starts]


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later.

    The first byte that differs from the suffix's own decides; the last suffix is larger than the empty one.
    """
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)  # of runs of one byte
    rising = np.append(text[ends[:-1] + 1] > text[ends[:-1]], False)
    return np.repeat(rising, np.diff(ends, prepend=-1))


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted by their bytes.  A
    scan over the buckets of first bytes, from low to high, puts each other
    suffix in place when it passes the suffix that follows it in the text.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    direct = np.flatnonzero(smaller_than_next(text))
    keys = np.ascontiguousarray(windows(text, direct, depth)).view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    edges = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))  # what follows it is empty, the least of all
    order = []
    for byte in range(256):
        front = np.concatenate([*induced[byte], np.zeros(0, np.int64)]).astype(np.int64)
        bucket = [front]
        while len(front):  # runs of one byte that end in a smaller one
            front = front[front > 0] - 1
            front = front[text[front] == byte]
            bucket.append(front)
        bucket.append(direct[edges[byte] : edges[byte + 1]])
        passed = np.concatenate(bucket)
        order.append(passed)
        before = passed[passed > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        firsts, at = np.unique(text[before], return_index=True)
        for first, part in zip(firsts, np.split(before, at[1:])):
            induced[first].append(part)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, rows: int = 1 << 16) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it, ``depth`` at most; 0 for the first."""
    lengths = np.zeros(len(order), np.int64)
    for k in range(1, len(order), rows):
        block = windows(text, order[k - 1 : k + rows], depth)
        differ = block[1:] != block[:-1]
        first = differ.argmax(axis=1)
        lengths[k : k + len(first)] = np.where(differ[np.arange(len(first)), first], first, depth)
    return lengths
