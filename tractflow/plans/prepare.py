"""The base table taken to model-ready form: keyed, encoded, split and folded.

``prepare`` computes the keyed base table once and writes it to the shared
checkpoint folder, which cuts the lineage back to the raw complaint scan:
the encoding, the split, the statistics and every model fit then read a few
thousand stored rows instead of re-aggregating the raw sources.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.functions.hashing import row_key
from tractflow.session import cut_lineage
from tractflow.plans.features import OneHotEncoding, feature_columns, learn_categories
from tractflow.plans.split import (
    FOLD_SEED, KEY_COLUMNS, assign_folds, grouped_split, stratified_split,
)


@dataclass
class Prepared:
    """Encoded rows with key, ``split`` and ``fold`` columns, and the feature list."""

    rows: DataFrame
    features: list[str]
    encoding: OneHotEncoding

    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def prepare(keyed: DataFrame, grouped: bool = False, folds: int = 5) -> Prepared:
    """Encode, split (by row with borough quotas, or by tract) and assign folds.

    Row splits take folds from the row key; grouped splits from the tract, so
    all rows of a tract share a fold as well as a side.
    """
    keyed = cut_lineage(keyed)
    encoding = learn_categories(keyed)
    if grouped:
        split = grouped_split(keyed)
        fold_key = F.col("census_tract")
    else:
        split = stratified_split(keyed)
        fold_key = row_key(*KEY_COLUMNS)
    split = assign_folds(split, folds, fold_key, FOLD_SEED)
    rows = encoding.transform(split, keep=KEY_COLUMNS + ["split", "fold"])
    rows = cut_lineage(rows)
    features = feature_columns(rows.columns, tuple(KEY_COLUMNS))
    return Prepared(rows, features, encoding)
