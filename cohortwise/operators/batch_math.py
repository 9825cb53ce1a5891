"""NumPy helpers used inside Arrow-batched tasks.

Spark partitions and shuffles the work; these functions only turn one Arrow
record batch into a dense matrix and draw reproducible uniforms from row keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def mix64(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijective 64-bit mix of each key."""
    with np.errstate(over="ignore"):
        z = x.astype(np.uint64) + _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        return z ^ (z >> np.uint64(31))


def mix64_into(z: np.ndarray, spare: np.ndarray) -> None:
    """``mix64`` in place, for arrays mixed over and over."""
    z += _GOLDEN
    for shift, factor in ((30, _M1), (27, _M2), (31, None)):
        np.right_shift(z, np.uint64(shift), out=spare)
        z ^= spare
        if factor is not None:
            z *= factor


def stream_key(*parts: int) -> np.uint64:
    """Fold small integers (seed, purpose, config, round) into one 64-bit key."""
    h = np.uint64(0)
    for p in parts:
        h = mix64(np.array([h ^ np.uint64(p & 0xFFFFFFFFFFFFFFFF)], dtype=np.uint64))[0]
    return h


def unit_uniform(ids: np.ndarray, key: np.uint64) -> np.ndarray:
    """A uniform double in (0, 1) per id, reproducible from (key, id) alone."""
    h = mix64(ids.astype(np.uint64) ^ key)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * (2.0**-53)


def batch_matrix(batch: pa.RecordBatch, features: Sequence[str] | str) -> np.ndarray:
    """The feature block of a record batch as an ``(rows, p)`` float64 matrix.

    ``features`` is either a list of numeric columns or the name of one array
    column whose rows all have the same length.
    """
    n = batch.num_rows
    if isinstance(features, str):
        arr = batch.column(batch.schema.get_field_index(features))
        flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return flat.reshape(n, -1) if n else np.zeros((0, 0))
    cols = [batch.column(batch.schema.get_field_index(f)).to_numpy(zero_copy_only=False) for f in features]
    if not cols:
        return np.zeros((n, 0))
    return np.column_stack([np.asarray(c, dtype=np.float64) for c in cols])


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, rows of ``x`` by rows of ``centers``."""
    d = (x * x).sum(axis=1)[:, None] + (centers * centers).sum(axis=1)[None, :] - 2.0 * (x @ centers.T)
    return np.maximum(d, 0.0)
