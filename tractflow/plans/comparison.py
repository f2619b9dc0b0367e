"""Which version of the base table predicts child poverty best in tracts that the model never saw?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.models.evaluation import regression_metrics
from tractflow.models.linear import linear_regression, regression_pipeline
from tractflow.models.preprocessing import present
from tractflow.operators.relational import bounded_broadcast
from tractflow.plans.features import CATEGORICAL, LABEL, OneHotEncoding, feature_columns, learn_categories
from tractflow.plans.modeling import best_penalty, penalty_trials
from tractflow.plans.prepare import Prepared
from tractflow.plans.split import FOLD_SEED, assign_folds, grouped_split
from tractflow.session import cut_lineage


def tract_sides(keyed: DataFrame) -> DataFrame:
    """``split`` and ``fold`` of each tract, so that all versions are held against the same tracts."""
    sides = assign_folds(grouped_split(keyed), key=F.col("census_tract"), seed=FOLD_SEED)
    return sides.select("census_tract", "split", "fold").distinct()


def prepare_version(table: DataFrame, sides: DataFrame) -> Prepared:
    """Encoded rows of the tracts that have a side. Features without a value in any training row are left out."""
    sides, _ = bounded_broadcast(sides)
    rows = cut_lineage(table.join(sides, "census_tract"))
    categorical = [c for c in CATEGORICAL if c in rows.columns]
    encoding = learn_categories(rows, categorical) if categorical else OneHotEncoding({})
    rows = encoding.transform(rows, keep=["census_tract", "split", "fold"])
    features = feature_columns(rows.columns, ("census_tract",))
    known = rows.where(F.col("split") == "train").agg(F.array(*[F.count(present(c)) for c in features])).first()[0]
    return Prepared(rows, [c for c, n in zip(features, known) if n], encoding)


def base_table_comparison(versions: dict[str, DataFrame], sides: DataFrame) -> DataFrame:
    """Scores of a tuned Lasso per version and split, each tract counting once with the mean of its predictions."""
    def scores(name: str, p: Prepared) -> DataFrame:
        alpha = best_penalty(penalty_trials(p))
        model = regression_pipeline(p.features, linear_regression(alpha, label=LABEL)).fit(p.train())
        tracts = model.transform(p.rows).groupBy("census_tract", "split").agg(
            F.first(LABEL).cast("double").alias("label"), F.avg("prediction").alias("prediction"))
        return regression_metrics(tracts).select(F.lit(name).alias("version"), "split", F.col("rows").alias("tracts"),
                                                 F.lit(alpha).alias("alpha"), "rmse", "r2")

    return reduce(DataFrame.unionByName, [scores(name, prepare_version(table, sides)) for name, table in versions.items()])
