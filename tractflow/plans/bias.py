"""Does the predicted child poverty run too low or too high for some communities?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.models import tuning
from tractflow.models.linear import linear_regression
from tractflow.plans.aggregates import census_features
from tractflow.plans.features import LABEL
from tractflow.plans.prepare import Prepared

POPULATION_GROUPS = ["hispanic", "white", "black", "native", "asian"]


def unseen_predictions(p: Prepared, alpha: float) -> DataFrame:
    """``census_tract`` and ``predicted``, its mean prediction by a Lasso that saw no row of the tract's fold.

    Folds must go by tract. Medians, scaling and weights are learned on all rows outside the fold.
    """
    folds = sorted(r[0] for r in p.rows.select("fold").distinct().collect())
    preparations = tuning.fold_preprocessing(p.rows, p.features, "fold", folds)

    def predicted(fold: int) -> DataFrame:
        held = F.col("fold") == fold
        # The label keeps its name: it is no feature, so preparation leaves it alone.
        fitted = linear_regression(alpha, label=LABEL).fit(preparations[fold].transform(p.rows.where(~held)))
        return fitted.transform(preparations[fold].transform(p.rows.where(held))).select("census_tract", "prediction")

    rows = reduce(DataFrame.unionByName, [predicted(f) for f in folds])
    return rows.groupBy("census_tract").agg(F.avg("prediction").alias("predicted"))


def prediction_bias_audit(census: DataFrame, predictions: DataFrame) -> DataFrame:
    """Known against predicted rates over all tracts, by borough and by largest population group.

    Each tract counts once. Groups tie in the order of ``POPULATION_GROUPS``; a tract without any known share is 'unknown'.
    """
    shares = {g: F.when(~F.isnan(g), F.col(g)) for g in POPULATION_GROUPS}
    most = F.greatest(*shares.values())
    largest = F.coalesce(*[F.when(share == most, F.lit(g)) for g, share in shares.items()], F.lit("unknown"))
    groupings = {"all": F.lit("all"), "borough": F.col("borough"), "largest_group": largest}
    tracts = census_features(census).join(predictions, "census_tract").select(
        F.col(LABEL).cast("double").alias("known"), "predicted",
        F.inline(F.array(*[F.struct(F.lit(g).alias("grouping"), name.alias("group_name")) for g, name in groupings.items()])))
    error = F.col("predicted") - F.col("known")
    return tracts.groupBy("grouping", "group_name").agg(
        F.count(F.lit(1)).alias("tracts"), F.avg("known").alias("mean_known"), F.avg("predicted").alias("mean_predicted"),
        F.avg(error).alias("mean_error"), F.sqrt(F.avg(error * error)).alias("rmse"))
