"""Two Bloom filters that tell which 64-bit hashes of a large table were seen more than once.

One filter holds hashes seen once, the other those seen again. Slices of the hash space are
filled in parallel; the second filter comes back and is small enough to broadcast. Its size is
fixed, so it does not grow with the table: a filter too small for a table lets more hashes
pass, never fewer.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 256
FILTER_BITS = 1 << 27


def probes(hashes: np.ndarray, slice_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two positions in a hash's slice; the top byte has chosen the slice."""
    mask = np.uint64(slice_bits - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(26)) & mask).astype(np.int64)


def filter_repeated(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
                    filter_bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of hashes seen at least twice, one row of bits per slice.

    ``hashes_of`` gives the distinct hashes of a batch and how often it has each.
    """
    slice_bits = filter_bits // SLICES

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, times = hashes_of(batch)
            # Two copies of a hash tell a filter all that more copies would.
            hashes = np.sort(np.repeat(hashes, np.minimum(times, 2)))
            parts = (hashes >> np.uint64(56)).astype(np.int32)
            pieces = np.split(hashes, np.flatnonzero(np.diff(parts)) + 1) if len(hashes) else []
            yield pa.record_batch([pa.array([int(p[0] >> np.uint64(56)) for p in pieces], pa.int32()),
                                   pa.array([p.tobytes() for p in pieces], pa.binary())], ["slice", "hashes"])

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = once.setdefault(part, np.zeros(slice_bits, bool))
                twice = again.setdefault(part, np.zeros(slice_bits, bool))
                hashes, times = np.unique(np.frombuffer(data, np.uint64), return_counts=True)
                a, b = probes(hashes, slice_bits)
                repeat = (times > 1) | (seen[a] & seen[b])
                twice[a[repeat]] = twice[b[repeat]] = True
                seen[a] = seen[b] = True
        yield pa.record_batch([pa.array(list(again), pa.int32()),
                               pa.array([zlib.compress(np.packbits(x).tobytes(), 1) for x in again.values()],
                                        pa.binary())], ["slice", "bits"])

    found = np.zeros((SLICES, slice_bits // 8), np.uint8)
    for row in rows.mapInArrow(sliced, "slice int, hashes binary").repartition("slice") \
            .mapInArrow(filled, "slice int, bits binary").collect():
        found[row["slice"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return found


def may_repeat(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter suspects; every repeated one is among them."""
    part, hit = (hashes >> np.uint64(56)).astype(np.int64), np.ones(len(hashes), bool)
    for at in probes(hashes, found.shape[1] * 8):
        hit &= (found[part, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return hit
