"""Data-quality reports: missing values per column, missing-value patterns, parse audit.

Each report is one aggregate pass over the table (the column loop only
builds expressions), turned long with ``explode`` so the result has one row
per column however wide the table is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tractflow.functions.parsing import blank_to_null, parse_integer, parse_number, parse_us_date

# Default share of missing values above which a column is reported as sparse.
SPARSE_THRESHOLD = 0.05


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, simple type name, NULL/NaN count and table row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_missing(df, c)).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                                 F.col(f"_n{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)])
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        "e.column_name", "e.data_type", "e.null_count", F.col("_rows").alias("row_count"))


def sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Columns whose missing count is strictly above ``threshold`` times the row count."""
    profile = null_profile(df)
    return profile.where(F.col("null_count") > F.lit(threshold) * F.col("row_count")).select(
        "column_name", "null_count",
        (F.col("null_count") / F.col("row_count")).alias("null_fraction"))


def sparsity_report(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Missing values of every column and whether they make it too sparse to keep."""
    return null_profile(df).select("column_name", "null_count", "row_count",
                                   (F.col("null_count") > F.lit(threshold) * F.col("row_count")).alias("sparse"))


def drop_sparse(df: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """``df`` without its sparse columns (one small report job decides which)."""
    names = [r["column_name"] for r in sparse_columns(df, threshold).collect()]
    return df.drop(*names)


def missing_patterns(df: DataFrame) -> DataFrame:
    """Row count per combination of missing columns (names in table order, comma-joined)."""
    flags = [F.when(is_missing(df, c), F.lit(c)) for c in df.columns]
    width = sum((is_missing(df, c).cast("int") for c in df.columns), F.lit(0))
    rows = df.select(F.concat_ws(",", *flags).alias("pattern"),
                     width.cast("int").alias("missing_columns"))
    return rows.groupBy("pattern", "missing_columns").agg(F.count(F.lit(1)).alias("rows"))


def parse_audit(table_name: str, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Blank, unparseable and parsed counts for each ``column: kind`` of one table.

    ``kind`` is ``date`` (month/day/four-digit year), ``number`` (whole-text
    decimal) or ``integer``. Blank means NULL or empty text.
    """
    parsers = {"date": parse_us_date, "number": parse_number, "integer": parse_integer}
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    for i, (name, kind) in enumerate(columns.items()):
        blank = blank_to_null(name).isNull()
        aggs += [F.count_if(blank).alias(f"_b{i}"),
                 F.count_if(~blank & parsers[kind](name).isNull()).alias(f"_u{i}")]
        entries.append(F.struct(F.lit(name).alias("column_name"),
                                F.col(f"_b{i}").alias("blank"), F.col(f"_u{i}").alias("unparseable")))
    counts = df.agg(*aggs)
    return counts.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        F.lit(table_name).alias("table_name"), "e.column_name", F.col("_rows").alias("rows"),
        "e.blank", "e.unparseable",
        (F.col("_rows") - F.col("e.blank") - F.col("e.unparseable")).alias("parsed"))


# Parsed columns of the raw sources and how each is read.
AUDITED_COLUMNS = {
    "crime": {"cmplnt_fr_dt": "date", "rpt_dt": "date", "latitude": "number",
              "longitude": "number"},
    "evictions": {"executed_date": "date", "latitude": "number", "longitude": "number"},
    "grad_outcomes": {"total_grads_n": "number", "dropped_out_n": "number", "cohort": "integer"},
}


def source_parse_audit(tables: Mapping[str, DataFrame],
                       audited: Mapping[str, Mapping[str, str]] = AUDITED_COLUMNS) -> DataFrame:
    """Parse audit of every audited column of every source, one row per column."""
    parts: Sequence[DataFrame] = [parse_audit(name, tables[name], cols)
                                  for name, cols in audited.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
