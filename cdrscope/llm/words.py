"""Words of texts and hashes of their word n-grams.

Words are runs of anything but ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Unrelated odd multipliers that give each place of an n-gram its own weight.
PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def split_words(text: str | None) -> list[bytes]:
    """Words in UTF-8; none for null."""
    # bytes.lower and bytes.split know only ASCII letters and white space.
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` word hashes; fewer words form one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for place in range(n):
        total += words[place:place + len(total)] * PLACES[place]
    return mix(total)
