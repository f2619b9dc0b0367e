"""Least squares and Lasso regression pipelines.

The Lasso objective is ``sum((y - b - w.x)^2) / (2n) + alpha * sum|w|`` with
an unpenalised intercept. Both fits use ``GramLinearRegression``: one
distributed pass sums the Gram matrix and moments of the rows, and the
solution is computed exactly from that small summary on the driver
(``tractflow.models.gram``). The number of passes over the data does not
depend on the solver's iterations, which keeps cross-validated searches over
many penalties cheap, and rank-deficient designs (full indicator sets plus
an intercept) still give their unique fitted values.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.models.gram import GramLinearModel, GramLinearRegression
from tractflow.models.preprocessing import MedianImputer, PopulationScaler

# Solver settings: the optimisation runs on the Gram summary, so a tight
# tolerance costs no extra passes over the data.
MAX_ITER = 100_000
TOL = 1e-13
VECTOR_COL = "_features_vec"


def linear_regression(alpha: float = 0.0, label: str = "label", features: str = VECTOR_COL,
                      prediction: str = "prediction", max_iter: int = MAX_ITER,
                      tol: float = TOL) -> GramLinearRegression:
    """Least squares when ``alpha`` is 0, else Lasso with penalty ``alpha``.

    ``max_iter`` caps the coordinate-descent sweeps of the Lasso solver.
    """
    return GramLinearRegression(featuresCol=features, labelCol=label, predictionCol=prediction,
                                alpha=float(alpha), maxIter=int(max_iter), tol=float(tol))


def with_vector(df: DataFrame, array_col: str = "features", out: str = VECTOR_COL) -> DataFrame:
    """Add the MLlib vector form of an ``array<double>`` feature column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def fit_on_arrays(train: DataFrame, alpha: float = 0.0, **kwargs) -> GramLinearModel:
    """Fit on rows with an ``array<double>`` column ``features`` and a ``label``."""
    return linear_regression(alpha, features="features", **kwargs).fit(train)


def predict_arrays(model: GramLinearModel, df: DataFrame) -> DataFrame:
    """Score rows with a ``features`` array."""
    return model.transform(df)


def regression_pipeline(features: list[str], estimator, approximate_medians: bool = False,
                        label: str = "label") -> Pipeline:
    """Impute (training medians), standardise (training mean/population std), assemble, fit.

    The whole unit is refitted inside every cross-validation fold, so no
    statistic of a held-out row reaches the model.
    """
    return Pipeline(stages=[
        MedianImputer(inputCols=features, outputCols=features, approximate=approximate_medians),
        PopulationScaler(inputCols=features, outputCols=features),
        VectorAssembler(inputCols=features, outputCol=VECTOR_COL, handleInvalid="keep"),
        estimator,
    ])


def preprocessing_pipeline(features: list[str], approximate_medians: bool = False) -> Pipeline:
    """The imputation, scaling and assembly stages without an estimator."""
    return Pipeline(stages=regression_pipeline(features, None, approximate_medians)
                    .getStages()[:-1])


def coefficients(model: GramLinearModel, names: list[str]) -> list[tuple[str, float]]:
    """(feature, weight) pairs plus an ``intercept`` row."""
    weights = [float(w) for w in model.coefficients]
    return list(zip(names, weights)) + [("intercept", model.fitted_intercept)]


def final_estimator(model: PipelineModel):
    return model.stages[-1]
