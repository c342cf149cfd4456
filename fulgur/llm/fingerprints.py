"""64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash

HASH_SEED = 42
#: Shingle hashes turned into bits at a time, so that a very long text takes bounded memory.
_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a whole text; 0 for a text without words.

    A-Z become lower case, words are runs of anything but ASCII white space,
    and every shingle of ``shingle_words`` words counts as often as it occurs
    (a shorter text is one shingle).  A bit is 1 when it is set in over half
    of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        part = np.ascontiguousarray(hashes[i:i + _AT_ONCE].astype("<u8")).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = 2 * ones > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
