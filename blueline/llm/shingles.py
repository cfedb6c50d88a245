"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from blueline.llm.hashing import Substrings, mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ORDER = 0xD6E8FEB86659FD93


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (A-Z in lower case, split at ASCII white space), and words before each text."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True  # a text's first byte starts a word even after a word of the text before
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | first[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | first[1:])) + 1
    return Substrings(_LOWER[data]).hash(starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``words`` words for each text of a chunk.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    hashes, before = word_hashes(data, bounds)
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    weights = [np.uint64(pow(_ORDER, k + 1, 1 << 64)) for k in range(words)]
    runs = sum((padded[k:k + len(hashes)] * w for k, w in enumerate(weights)), np.zeros(1, np.uint64))
    runs = mix(runs)
    for low, high in zip(before[:-1], before[1:]):
        count = high - low
        if count >= words:
            found = np.sort(runs[low:high - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif count:
            whole = sum((hashes[low + k:low + k + 1] * weights[k] for k in range(count)), np.zeros(1, np.uint64))
            yield mix(whole + np.uint64(count))
        else:
            yield hashes[:0]
