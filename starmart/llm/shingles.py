"""Word shingle hashing, shared by both fingerprinting algorithms."""

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined `shingle_size`-word shingle, including duplicates.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
