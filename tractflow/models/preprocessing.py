"""Preprocessing estimators fitted with SQL aggregates: exact medians and population scaling.

MLlib's ``Imputer`` uses approximate quantiles and ``StandardScaler`` the
sample standard deviation; the base table is prepared with exact medians
(the mean of the two middle values for an even count) and the population
standard deviation. Each fit is a single aggregate job over the training
rows; only one number per feature reaches the driver. Both are
``pyspark.ml`` stages, so they sit in a ``Pipeline`` and are saved and
loaded with it.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank accuracy of approximate medians: rank error at most count / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def present(name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip both."""
    c = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(c), c)


def _long(df: DataFrame, exprs: list[Column]) -> DataFrame:
    """Unpivot expressions to (feature index, value) rows."""
    return df.select(F.posexplode(F.array(*exprs)).alias("_feature", "_value"))


def _per_feature(rows, n: int, *names: str) -> list:
    got = {r["_feature"]: r for r in rows}
    out = []
    for i in range(n):
        r = got.get(i)
        vals = [None if r is None or r[k] is None else float(r[k]) for k in names]
        out.append(vals[0] if len(vals) == 1 else tuple(vals))
    return out


def exact_medians(df: DataFrame, cols: list[str]) -> list[float | None]:
    """Exact interpolated median of each column (NULL/NaN skipped).

    The columns are unpivoted to (feature, value) rows and grouped by
    feature, so the aggregate has one function however many columns there
    are.
    """
    rows = _long(df, [present(c) for c in cols]).groupBy("_feature").agg(
        F.median("_value").alias("m")).collect()
    return _per_feature(rows, len(cols), "m")


def approx_medians(df: DataFrame, cols: list[str],
                   accuracy: int = MEDIAN_ACCURACY) -> list[float | None]:
    """Approximate medians that are data values within ``count / accuracy`` ranks."""
    rows = _long(df, [present(c) for c in cols]).groupBy("_feature").agg(
        F.percentile_approx("_value", 0.5, accuracy).alias("m")).collect()
    return _per_feature(rows, len(cols), "m")


def fill_expr(name: str, value: float | None) -> Column:
    filled = present(name)
    return filled if value is None else F.coalesce(filled, F.lit(float(value)))


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def _sql_present(name: str) -> str:
    c = f"CAST({_sql_name(name)} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def replace_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Replace or add columns from SQL expressions in a single projection.

    Wide feature tables get one projection with every expression instead of
    one plan step per column, which keeps planning time flat in the number
    of features.
    """
    items = [f"{exprs[c]} AS {_sql_name(c)}" if c in exprs else _sql_name(c) for c in df.columns]
    items += [f"{e} AS {_sql_name(c)}" for c, e in exprs.items() if c not in df.columns]
    return df.selectExpr(*items)


def mean_and_std(df: DataFrame, exprs: list[Column]) -> list[tuple[float | None, float | None]]:
    """Mean and population standard deviation of each expression (unpivoted, grouped)."""
    rows = _long(df, [e.cast("double") for e in exprs]).groupBy("_feature").agg(
        F.avg("_value").alias("mean"), F.stddev_pop("_value").alias("std")).collect()
    return _per_feature(rows, len(exprs), "mean", "std")


class _HasValues(Params):
    values = Param(Params._dummy(), "values", "one fitted number per input column",
                   typeConverter=TypeConverters.toList)
    scales = Param(Params._dummy(), "scales", "one fitted scale per input column",
                   typeConverter=TypeConverters.toList)


class MedianImputerModel(Model, HasInputCols, HasOutputCols, _HasValues,
                         DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL and NaN with the fitted median of each column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, o, v in zip(self.getInputCols(), self.getOutputCols(),
                           self.getOrDefault(self.values)):
            filled = _sql_present(c)
            exprs[o] = filled if v is None else f"coalesce({filled}, {_sql_double(v)})"
        return replace_columns(df, exprs)


class MedianImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Learns each column's median on the fitting rows (exact, or approximate at scale)."""

    approximate = Param(Params._dummy(), "approximate", "use percentile_approx medians",
                        typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, approximate=False):
        super().__init__()
        self._setDefault(approximate=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        outs = self.getOutputCols() if self.isSet(self.outputCols) else cols
        medians = (approx_medians if self.getOrDefault(self.approximate) else exact_medians)(df, cols)
        return MedianImputerModel(inputCols=cols, outputCols=outs, values=medians)


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, _HasValues,
                            DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / std``, or ``x - mean`` where the fitted std is 0."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, values=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, o, m, s in zip(self.getInputCols(), self.getOutputCols(),
                              self.getOrDefault(self.values), self.getOrDefault(self.scales)):
            centred = (f"(CAST({_sql_name(c)} AS DOUBLE) - "
                       f"{_sql_double(m if m is not None else 0.0)})")
            exprs[o] = f"({centred} / {_sql_double(s)})" if s else centred
        return replace_columns(df, exprs)


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Learns mean and population standard deviation of each column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        outs = self.getOutputCols() if self.isSet(self.outputCols) else cols
        stats = mean_and_std(df, [F.col(f"`{c}`").cast("double") for c in cols])
        return PopulationScalerModel(inputCols=cols, outputCols=outs,
                                     values=[m for m, _ in stats], scales=[s for _, s in stats])
