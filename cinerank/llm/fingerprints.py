"""Document fingerprints that survive shifts.

A rolling gear hash over the last 32 bytes decides where a text is cut, so an
insertion moves only the cuts near it. Cuts are normalised: before the usual
chunk length a harder condition must hold, after it an easier one. A fingerprint
is the set of chunk digests with their lengths, and two fingerprints are compared
by the share of text that their common chunks hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks

SHORTEST, USUAL, LONGEST = 16, 64, 512  # bytes of a chunk
HARD_BITS, EASY_BITS = 7, 4
WINDOW = 32

_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 2166136261) for b in range(256)], np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Per byte, the sum of the gear values of the last 32 bytes, each doubled once per byte since."""
    hashes = _GEAR[data]
    width = 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where chunks end. Only the hashes decide, except for the least and greatest length."""
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    easy = np.flatnonzero(hashes >> np.uint32(32 - EASY_BITS) == 0)
    hard = (hashes[easy] >> np.uint32(32 - HARD_BITS) == 0).tolist()
    ends, begin = [], 0
    for at, is_hard in zip((easy + 1).tolist(), hard):
        while at - begin > LONGEST:
            begin += LONGEST
            ends.append(begin)
        if at - begin >= (SHORTEST if is_hard else USUAL):
            ends.append(at)
            begin = at
    while len(data) - begin > LONGEST:
        begin += LONGEST
        ends.append(begin)
    if begin < len(data):
        ends.append(len(data))
    return ends


def fingerprint_of(text: str) -> str:
    """Distinct chunks as ``digest:length``, in order of digest, joined by commas; empty for no text."""
    data = text.encode()
    chunks, begin = {}, 0
    for end in chunk_ends(data):
        chunks[xxhash.xxh3_64_hexdigest(data[begin:end])] = end - begin
        begin = end
    return ",".join(f"{digest}:{length}" for digest, length in sorted(chunks.items()))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; a null text has that of an empty one, which is empty."""
    @F.arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_of(t) if t else "" for t in batch.to_pylist()], pa.string())

    return fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """Containment of two fingerprints, 0 to 1: bytes in common chunks over the
    bytes of the shorter one. Two empty fingerprints are alike, an empty one is
    unlike any other."""
    def size(chunks: Column) -> Column:
        return F.aggregate(chunks, F.lit(0.0), lambda total, chunk: total
                           + F.substring_index(chunk, ":", -1).cast("double"))

    a, b = F.split(one, ","), F.split(other, ",")
    return (F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0)
            .otherwise(size(F.array_intersect(a, b)) / F.least(size(a), size(b))))


ship_with_tasks(__name__)
