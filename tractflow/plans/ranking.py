"""Where resources are most needed: all census tracts ranked by predicted child poverty."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.operators.relational import global_rank, top_k
from tractflow.plans.base_table import panel_from_facts
from tractflow.plans.features import OneHotEncoding
from tractflow.plans.split import KEY_COLUMNS


def feature_rows(census: DataFrame, facts: DataFrame, encoding: OneHotEncoding) -> DataFrame:
    """Encoded rows of every tract, labelled or not, for its borough's years and offense categories."""
    return encoding.transform(panel_from_facts(census, facts, labelled=False), strict=False, keep=KEY_COLUMNS)


def tract_predictions(census: DataFrame, facts: DataFrame, encoding: OneHotEncoding, model: PipelineModel) -> DataFrame:
    """Mean prediction of each tract over its feature rows."""
    return model.transform(feature_rows(census, facts, encoding)).groupBy("census_tract").agg(F.avg("prediction").alias("predicted_rate"))


def tract_priority_ranking(census: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every census tract with its known and predicted rate and, if people live there, its rank by the latter."""
    known = F.col("childpoverty")
    tracts = census.select(F.col("censustract").alias("census_tract"), "borough", "totalpop",
                           F.when(~F.isnan(known), known).alias("known_rate")).join(predictions, "census_tract", "left")
    ranked = F.col("predicted_rate").isNotNull() & (F.coalesce("totalpop", F.lit(0)) != 0)
    order = [F.when(ranked, F.col("predicted_rate")).desc_nulls_last(), F.col("census_tract").asc()]
    placed = global_rank(tracts, order, "priority_rank")
    return placed.select("census_tract", "borough", "known_rate", "predicted_rate",
                         F.when(ranked, F.col("priority_rank")).cast("int").alias("priority_rank"))


def most_needed(ranking: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` tracts of the ranking, for a short list."""
    return top_k(ranking.where(F.col("priority_rank").isNotNull()), [F.col("priority_rank")], n)


def tract_priority_reasons(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """What each feature adds to a tract's predicted rate, strongest first.

    ``rows`` are the ``feature_rows``, ``model`` a saved chain of imputation, scaling, assembly and linear fit. The
    contributions of a tract and the model's intercept add up to its predicted rate.
    """
    imputer, scaler, _, fit = model.stages
    names = scaler.getInputCols()
    means = imputer.transform(rows).groupBy("census_tract").agg(
        F.array(*[F.avg(F.col(f"`{c}`").cast("double")) for c in names]).alias("_means"))
    reasons = []
    for i, (name, weight, centre, scale) in enumerate(zip(
            names, fit.coefficients, scaler.getOrDefault(scaler.values), scaler.getOrDefault(scaler.scales))):
        value = F.col("_means")[i]
        part = (value - F.lit(centre)) * F.lit(float(weight) / (scale or 1.0)) if weight else F.lit(0.0)
        reasons.append(F.struct(F.lit(name).alias("feature"), value.alias("value"), part.alias("contribution")))
    strongest = Window.partitionBy("census_tract").orderBy(F.abs("contribution").desc(), "feature")
    return means.select("census_tract", F.inline(F.array(*reasons))).withColumn("reason_rank", F.row_number().over(strongest))
