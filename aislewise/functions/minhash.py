"""MinHash band keys for locality-sensitive hashing (LSH) of similar sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def lsh_band_keys(tokens: Column | str, n_bands: int, rows_per_band: int) -> Column:
    """Compute one LSH key per band for a non-empty array of 64-bit hashes.

    Two sets with Jaccard similarity J collide in a band with probability ``J ** rows_per_band``.
    """
    multipliers = np.random.default_rng(0).integers(
        1 << 63, size=(n_bands, rows_per_band), dtype=np.uint64
    )
    odd_multipliers = multipliers * 2 + 1

    @arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().view(np.uint64)
        sizes = sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        keys = np.zeros((n_bands, len(sets)), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(odd_multipliers):
            keys[band] = (
                keys[band] + np.minimum.reduceat(values * multiplier, starts)
            ) * multiplier
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * n_bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys(tokens)
