"""NumPy kernels for comparing byte strings by their sets of 8-byte shingles.

Each shingle fits exactly in a 64-bit integer, so sets are compared without hash collisions.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_BYTES = 8

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Number of shingles hashed at a time, small enough for all their hashes to fit in the CPU cache.
_BLOCK_SIZE = 512


def shingles(code: bytes) -> np.ndarray:
    """Return the sorted, distinct shingles taken at every byte offset of `code`."""
    sorted_shingles = np.sort(
        np.ndarray(len(code) - SHINGLE_BYTES + 1, "<u8", code, strides=(1,))
    )
    return sorted_shingles[np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])]


def similarities(codes: pa.Table) -> pa.Table:
    """Compute the Jaccard similarity between each `id` and each of its `partners`.

    Every partner must also have its own row containing its `code`.
    """
    ids = codes["id"].to_pylist()
    shingles_by_id = dict(
        zip(ids, map(shingles, codes["code"].to_pylist()), strict=True)
    )
    pairs = [
        {
            "code_a": code_id,
            "code_b": partner_id,
            "similarity": _jaccard(shingles_by_id[code_id], shingles_by_id[partner_id]),
        }
        for code_id, partner_ids in zip(ids, codes["partners"].to_pylist(), strict=True)
        for partner_id in partner_ids
    ]
    return pa.Table.from_pylist(pairs)


def signatures(codes: pd.Series, num_bands: int, hashes_per_band: int) -> pd.DataFrame:
    """Compute each bytecode's MinHash signature as LSH `buckets` (one per band) and a 1-bit `sketch`.

    Two bytecodes with similarity s share a band's bucket with probability s ** hashes_per_band. The sketch
    packs one bit per hash into 64-bit words, and each bit differs with probability (1 - s) / 2.
    """
    seeds = _mix_hash(np.arange(1, num_bands * hashes_per_band + 1, dtype=np.uint64))
    multipliers = (seeds.astype(np.uint32) | np.uint32(1))[:, None]

    def compute_signature(code: bytes) -> tuple[np.ndarray, np.ndarray]:
        shingle_hashes = _mix_hash(shingles(code) + seeds[0]).astype(np.uint32)
        blocks = (
            shingle_hashes[start : start + _BLOCK_SIZE]
            for start in range(0, len(shingle_hashes), _BLOCK_SIZE)
        )
        min_hashes = np.min(
            [(multipliers * block).min(axis=1) for block in blocks], axis=0
        )
        hashes = _mix_hash(min_hashes + seeds).view(np.int64)
        return hashes.reshape(num_bands, -1).sum(axis=1), np.packbits(hashes < 0).view(
            np.int64
        )

    return pd.DataFrame(
        list(map(compute_signature, codes)), columns=["buckets", "sketch"]
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    # Both inputs are sorted, so the stable sort only has to merge them.
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
