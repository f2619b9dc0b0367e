"""Filters, grouped counts and sums, pivots, top-k and join helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractflow.functions.parsing import parse_number
from tractflow.session import cut_lineage

# Default row bound for broadcasting a derived table; above it joins shuffle.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20
# Room counted for a text value.
TEXT_BYTES = 40


def filter_ci(df: DataFrame, **equals: str) -> DataFrame:
    """Rows where each named column equals its value, ignoring case; NULL never matches."""
    cond = reduce(lambda a, b: a & b,
                  [F.lower(F.col(c)) == F.lower(F.lit(v)) for c, v in equals.items()])
    return df.where(cond)


def drop_sentinels(df: DataFrame, sentinels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop rows whose column holds NULL or one of the listed marker values."""
    conds = [F.col(c).isNotNull() & ~F.col(c).isin(list(v)) for c, v in sentinels.items()]
    return df.where(reduce(lambda a, b: a & b, conds))


def filter_years(year: Column | str, first: int, last: int | None = None) -> Column:
    """Predicate for an inclusive year range, or open-ended from ``first`` when ``last`` is None."""
    year = F.col(year) if isinstance(year, str) else year
    return year >= first if last is None else year.between(first, last)


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str = "count") -> DataFrame:
    """``COUNT(*)`` per group; NULL keys form their own group.

    Counting is map-side combined, so a key that holds a large share of the
    rows shuffles one partial count per input task, not its rows.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[Column | str], sums: Mapping[str, str]) -> DataFrame:
    """Sums of numbers stored as text; unreadable text is skipped, all-unreadable gives NULL."""
    return df.groupBy(*keys).agg(*[F.sum(parse_number(src)).alias(out)
                                   for out, src in sums.items()])


def value_token(value) -> str:
    """Column-name form of a category value: spaces to ``_``, a minus sign to ``m``."""
    return str(value).replace(" ", "_").replace("-", "m")


def pivot_sum(df: DataFrame, index: str, column: str, values: Sequence,
              measures: Mapping[str, str], fill=0,
              name=lambda measure, value: f"{measure}_{value_token(value)}") -> DataFrame:
    """Long to wide: one row per non-NULL ``index``, one column per (measure, value).

    ``values`` fixes the output schema, so no discovery job runs and the plan
    is known before execution. Rows whose pivot value is not listed are
    ignored; missing or NULL cells become ``fill``. The aggregation runs on
    (index, value) first, so it combines map-side like any grouped sum.
    """
    base = df.where(F.col(index).isNotNull() & F.col(column).isin(list(values)))
    aggs = [F.sum(F.col(src)).alias(out) for out, src in measures.items()]
    wide = base.groupBy(index).pivot(column, list(values)).agg(*aggs)
    single = len(aggs) == 1
    cols = [F.col(index)]
    for out in measures:
        for v in values:
            pivot_name = str(v) if single else f"{v}_{out}"
            c = F.col(f"`{pivot_name}`")
            if fill is not None:
                c = F.coalesce(c, F.lit(fill).cast(wide.schema[pivot_name].dataType))
            cols.append(c.alias(name(out, v)))
    return wide.select(*cols)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Sort then limit; Spark plans it as a per-partition top-k plus a final merge."""
    return df.orderBy(*order).limit(k)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", parts: int | None = None) -> DataFrame:
    """Number all rows from 1 without gaps in the given order.

    Rows are dealt into ranges of the order; each range is numbered by itself and starts where those before it
    end, so no task sees all rows. The order should tell rows apart: equal rows are numbered in any order.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = cut_lineage(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_place", within).join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_range", "_start", "_place"))


def preview(df: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` rows, in no particular order, for a look at the data."""
    return df.limit(n)


def join_all(frames: Iterable[DataFrame], on: Sequence[str], how: str = "inner") -> DataFrame:
    """Chain of joins of several frames on the same key columns (SQL NULL semantics)."""
    return reduce(lambda a, b: a.join(b, list(on), how), frames)


def enrich(spine: DataFrame, parts: Sequence[tuple[DataFrame, str | Sequence[str], str]],
           max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach several frames to a spine, each with its own key and join type.

    Each attached frame is broadcast when its row count is within the bound
    (wide per-borough pivots are a handful of rows) and shuffled otherwise.
    """
    out = spine
    for frame, on, how in parts:
        side, _ = bounded_broadcast(frame, max_broadcast_rows)
        out = out.join(side, on if isinstance(on, str) else list(on), how)
    return out


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, int]:
    """Mark ``df`` for broadcast only after checking its size; also returns its row count.

    The frame is expected to be a small derived table. It is written to the
    shared checkpoint folder once, then counted and joined from there, so nothing stays
    cached and each call sees the sources as they are. Above ``max_rows`` rows or
    ``BROADCAST_MAX_BYTES`` it is returned unmarked and the join shuffles.
    """
    df = cut_lineage(df)
    n = df.count()
    width = sum(TEXT_BYTES if f.dataType.simpleString() == "string" else 8 for f in df.schema.fields)
    return (F.broadcast(df) if n <= max_rows and n * width <= BROADCAST_MAX_BYTES else df), n
