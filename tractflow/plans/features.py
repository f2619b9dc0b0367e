"""Encoding and model preparation of the base table.

* one-hot encoding of borough, relative year and offense category, learning
  the categories from the data in one small aggregate and keeping all of them;
* the model feature list: every encoded column except the label
  (``childpoverty``) and ``poverty``, which would leak it;
* per-feature statistics on training rows only (medians, mean, population
  standard deviation) and the model-ready table built from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractflow.models.preprocessing import (
    MedianImputerModel, PopulationScalerModel, approx_medians, exact_medians, fill_expr,
    mean_and_std, present,
)
from tractflow.operators.relational import value_token
from tractflow.sources.tables import read_csv, write_csv

CATEGORICAL = ["borough", "relative_data_year", "complaint_type"]
LABEL = "childpoverty"
WITHHELD = ["childpoverty", "poverty"]
VARIANCE_THRESHOLD = 0.025


@dataclass(frozen=True)
class OneHotEncoding:
    """Learned categories per column, in output order."""

    categories: dict[str, list]

    def names(self) -> list[str]:
        return [f"{c}_{value_token(v)}" for c, vals in self.categories.items() for v in vals]

    def transform(self, df: DataFrame, strict: bool = True, keep: list[str] = ()) -> DataFrame:
        """Indicator columns first, then the remaining columns in their order.

        Columns named in ``keep`` (row keys, the split) come first, unchanged,
        even when they are also encoded.

        With ``strict``, a non-NULL value that was not seen when learning the
        categories fails the job instead of silently encoding as all zeros.
        A missing value has 0.0 in every indicator.
        """
        indicators = []
        for c, vals in self.categories.items():
            col = F.col(c)
            if strict:
                unseen = col.isNotNull() & ~col.isin(vals)
                col = F.when(unseen, F.raise_error(F.concat(
                    F.lit(f"unseen category in {c}: "), F.col(c).cast("string")))).otherwise(col)
            for v in vals:
                indicators.append(F.coalesce((col == F.lit(v)).cast("double"), F.lit(0.0))
                                  .alias(f"{c}_{value_token(v)}"))
        rest = [F.col(f"`{c}`") for c in df.columns
                if c not in self.categories and c not in keep]
        return df.select(*[F.col(f"`{c}`") for c in keep], *indicators, *rest)


def learn_categories(df: DataFrame, cols: list[str] = CATEGORICAL) -> OneHotEncoding:
    """Distinct non-NULL values of each column, sorted by the column's own order.

    One aggregate job; the category sets are small (boroughs, years,
    offense categories), which is what makes one-hot encoding sensible.
    """
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return OneHotEncoding({c: list(row[c]) for c in cols})


def one_hot(df: DataFrame, cols: list[str] = CATEGORICAL) -> DataFrame:
    return learn_categories(df, cols).transform(df)


def stratum_key(indicator_cols: list[str]):
    """Key text from 0/1 indicator columns, e.g. ``'01000'`` for the second of five boroughs."""
    return F.concat(*[F.col(f"`{c}`").cast("int").cast("string") for c in indicator_cols])


def save_encoded_csv(spark: SparkSession, encoded: DataFrame, path: str) -> DataFrame:
    """Write the encoded table as headed CSV (replacing earlier output) and read it back."""
    schema = StructType(encoded.schema.fields)
    write_csv(encoded, path)
    return read_csv(spark, path, schema)


def feature_columns(encoded_columns: list[str], key_cols: tuple = ()) -> list[str]:
    """Model features: encoded columns other than keys, the label and withheld columns."""
    return [c for c in encoded_columns if c not in WITHHELD and c not in key_cols
            and c != "split" and c != "fold"]


def _long(spark: SparkSession, names: list[str], **values: list) -> DataFrame:
    rows = [tuple([n] + [None if v[i] is None else float(v[i]) for v in values.values()])
            for i, n in enumerate(names)]
    schema = "column_name string, " + ", ".join(f"{k} double" for k in values)
    return spark.createDataFrame(rows, schema)


def median_report(train: DataFrame, features: list[str], approximate: bool = False) -> DataFrame:
    """One row per feature with its median over training rows."""
    medians = (approx_medians if approximate else exact_medians)(train, features)
    return _long(train.sparkSession, features, median=medians)


def scaling_report(train: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population std per feature after filling with training medians."""
    medians = exact_medians(train, features)
    stats = mean_and_std(train, [fill_expr(c, m) for c, m in zip(features, medians)])
    return _long(train.sparkSession, features, mean=[m for m, _ in stats],
                 std=[s for _, s in stats])


def variance_report(encoded: DataFrame, features: list[str],
                    threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Population variance of each feature (NULL/NaN skipped) and whether it is kept."""
    counts = encoded.agg(*[F.var_pop(present(c)).alias(f"_{i}") for i, c in enumerate(features)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("variance"))
                        for i, c in enumerate(features)])
    return counts.select(F.explode(entries).alias("e")).select(
        "e.column_name", "e.variance",
        F.coalesce(F.col("e.variance") > F.lit(threshold), F.lit(False)).alias("keep"))


def drop_low_variance(encoded: DataFrame, features: list[str],
                      threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """``encoded`` without the features at or below the variance threshold."""
    dropped = [r["column_name"] for r in variance_report(encoded, features, threshold)
               .where(~F.col("keep")).collect()]
    return encoded.drop(*dropped)


def model_input(rows: DataFrame, features: list[str], key_cols: list[str],
                train_filter=None) -> DataFrame:
    """Key, split, label and the imputed, standardised feature array.

    Medians, means and standard deviations are fitted on training rows only
    (``split == 'train'`` unless ``train_filter`` says otherwise) and applied
    to every row.
    """
    cond = train_filter if train_filter is not None else F.col("split") == "train"
    train = rows.where(cond)
    medians = exact_medians(train, features)
    stats = mean_and_std(train, [fill_expr(c, m) for c, m in zip(features, medians)])
    imputer = MedianImputerModel(inputCols=features, outputCols=features, values=medians)
    scaler = PopulationScalerModel(inputCols=features, outputCols=features,
                                   values=[m for m, _ in stats], scales=[s for _, s in stats])
    scaled = scaler.transform(imputer.transform(rows))
    return scaled.select(*key_cols, "split", F.col(LABEL).cast("double").alias("label"),
                         F.array(*[F.col(f"`{c}`") for c in features]).alias("features"))
