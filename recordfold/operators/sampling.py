"""Fixed-size random sampling that is deterministic across task retries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uniform_sample(
    df: DataFrame, key: str, sample_size: int, n_rows: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample `sample_size` of the `n_rows` rows, or return all if there are no more.

    Selects the rows with the smallest hash of their unique `key`. A hash threshold pre-filters to
    slightly more than `sample_size` candidates, keeping the final top-k small regardless of the
    partition count. The threshold's margin of ten standard deviations is sufficient in practice.
    """
    if n_rows <= sample_size:
        return df
    key_hash = F.xxhash64(key, F.lit(seed))
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / n_rows
    candidates_df = (
        df.filter(key_hash < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates_df.orderBy(key_hash, key).limit(sample_size)
