"""Word shingles of a text as 64-bit hashes, and their MinHash sketches.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text's set holds its distinct runs of ``width`` words; a shorter text
counts as one run; a text without words has an empty set.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

BANDS, ROWS = 40, 5

# (samples, bits) of the odd sketch beside the bands, and of the finer one for
# documents that still need comparing.
COARSE = (BANDS * ROWS, 512)
FINE = (4096, 4096)

# Values hashed at a time, so that memory does not follow the text's length.
AT_ONCE = 200_000


@cache
def hash_functions(samples: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    flips = random.integers(0, 2**32, samples, dtype=np.uint32)[:, None]
    return flips, random.integers(0, 2**31, samples, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of the whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    run = min(width, len(words))
    joined = np.full(len(words) - run + 1, run, np.uint64)
    for k in range(run):
        joined = mixed(joined + hashes[k : len(words) - run + 1 + k])
    return np.unique(joined)


def minima(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest value of the set under each of ``samples`` hash functions."""
    flips, factors = hash_functions(samples)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(samples, 2**32 - 1, np.uint32)
    step = AT_ONCE // samples
    for k in range(0, len(low), step):
        np.minimum(best, ((low[k : k + step] ^ flips) * factors).min(axis=1), out=best)
    return best


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band of ``ROWS`` samples."""
    rows = samples.astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def odd_sketch(samples: np.ndarray, bits: int) -> np.ndarray:
    """Parity bitmap of the samples as signed 64-bit words: a bit is set when
    an odd number of (function, minimum) pairs falls on it. Equal samples of
    two sets cancel out in the XOR of their bitmaps, so the bits left count
    the samples that differ."""
    place = mixed((np.arange(len(samples), dtype=np.uint64) << np.uint64(32)) + samples) % np.uint64(bits)
    odd = np.bincount(place.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float, samples: int, bits: int) -> float:
    """The bits expected to differ between the sketches of two sets of this
    Jaccard similarity; more differ when they are less alike."""
    return bits / 2 * (1 - float(np.exp((similarity - 1) * 4 * samples / bits)))


def digest(shingles: np.ndarray) -> str:
    """Equal for equal sets."""
    return xxh3_128_hexdigest(shingles.tobytes())
