"""Keyed Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tractflow.functions.hashing import keyed_uniform


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: str = "0") -> DataFrame:
    """Keep each key with probability ``fraction``, decided by a keyed hash.

    All rows sharing a key are kept or dropped together and the choice does
    not depend on partitioning, so the sample is repeatable and survives task
    retries. Counts taken from it are not scaled up.
    """
    return df.where(keyed_uniform(seed, df[key]) < fraction)
