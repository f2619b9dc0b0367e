"""Source setup: declare the raw tables, probe them, and keep Parquet copies of complaints.

Complaint records are the largest source. They are converted once into
Parquet partitioned by offense category and borough, so later reads that
filter on those columns open only the matching folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tractflow.functions.parsing import blank_to_null
from tractflow.operators.relational import filter_ci, preview
from tractflow.operators.sampling import keyed_sample
from tractflow.session import cut_lineage
from tractflow.sources.schemas import SOURCES
from tractflow.sources.tables import (
    ensure_database, list_partitions, list_tables, recover_partitions, register_table,
    write_delimited, write_partitioned,
)

PARTITION_COLUMNS = ["law_cat_cd", "borough"]
SAMPLE_FRACTION = 0.02
SAMPLE_SEED = "0"


def setup_probes() -> dict:
    """One predicate per source that a correctly loaded table must be able to match."""
    return {
        "census": F.col("borough") == "Bronx",
        "census_block": F.lit(True),
        "crime": (F.lower("law_cat_cd") == "misdemeanor") & (F.lower("borough") == "bronx"),
        "evictions": F.col("borough") == "BRONX",
        "grad_outcomes": F.col("dbn") == "01M448",
        "hs_info": F.col("dbn") == "01M448",
        "jobs": F.col("agency").contains("HOUSING"),
    }


def check_tables(tables: dict[str, DataFrame], probes: dict, lengths: dict[str, Column] | None = None) -> DataFrame:
    """Per table: row count, column count, rows matching its probe and, if asked for, its text length."""
    more = lambda name: [lengths[name].alias("text_length")] if lengths else []
    names = ["text_length"] if lengths else []
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_if(F.coalesce(probes[name], F.lit(False))).alias("probe_count"), *more(name))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).alias("column_count"), "probe_count", *names)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def raw_table_setup(spark: SparkSession, root: str, db: str = "city_raw",
                    fmt: str = "parquet", sep: str = "\t") -> DataFrame:
    """Declare all seven sources as external tables in ``db`` and probe each one.

    Sources are ``<root>/<name>.parquet`` (``fmt='parquet'``) or folders of
    delimited files ``<root>/<name>`` (``fmt='csv'``, header lines skipped).
    Existing tables are dropped and recreated, so a rerun gives the same rows.
    """
    if not ensure_database(spark, db):
        raise RuntimeError(f"database {db} was not created")
    for name, schema in SOURCES.items():
        path = f"{root.rstrip('/')}/{name}.parquet" if fmt == "parquet" else f"{root}/{name}"
        register_table(spark, db, name, schema, path, fmt=fmt, sep=sep)
    missing = set(SOURCES) - set(list_tables(spark, db))
    if missing:
        raise RuntimeError(f"tables not listed after setup: {sorted(missing)}")
    return check_tables({n: spark.table(f"{db}.{n}") for n in SOURCES}, setup_probes())


# How each source comes as text: the census sources separated by commas, the others by tabs.
COMMA_SEPARATED = {"census", "census_block"}
COMPRESSED = {"crime"}


def text_length(schema: StructType) -> Column:
    """Characters in all text columns over all rows; missing values count as 0."""
    texts = [F.coalesce(F.length(F.col(f.name)), F.lit(0)) for f in schema.fields if isinstance(f.dataType, StringType)]
    return F.coalesce(F.sum(reduce(Column.__add__, texts, F.lit(0).cast("long"))), F.lit(0).cast("long"))


def raw_text_load(spark: SparkSession, sources: dict[str, DataFrame], path: str, db: str = "city_raw_text") -> DataFrame:
    """Write the sources as delimited text, declare the files as tables in ``db``, and confirm what arrives.

    Rows and characters are counted while the files are written and again when the tables are read; a
    difference stops the job. One row per table: rows, columns, probe matches and text length.
    Running it again replaces files and tables.
    """
    if not ensure_database(spark, db):
        raise RuntimeError(f"database {db} was not created")
    written = {}
    for name, df in sources.items():
        sep, seen = "," if name in COMMA_SEPARATED else "\t", Observation(f"written_{name}")
        watched = df.observe(seen, F.count(F.lit(1)).alias("row_count"), text_length(df.schema).alias("text_length"))
        write_delimited(watched, f"{path}/{name}", sep, "gzip" if name in COMPRESSED else "none")
        register_table(spark, db, name, df.schema, f"{path}/{name}", sep=sep, quoted=True)
        written[name] = (seen.get["row_count"], seen.get["text_length"])
    missing = set(sources) - set(list_tables(spark, db))
    if missing:
        raise RuntimeError(f"tables not listed after setup: {sorted(missing)}")
    tables = {name: spark.table(f"{db}.{name}") for name in sources}
    lengths = {name: text_length(df.schema) for name, df in tables.items()}
    loaded = cut_lineage(check_tables(tables, setup_probes(), lengths))
    arrived = {r["table_name"]: (r["row_count"], r["text_length"]) for r in loaded.collect()}
    if arrived != written:
        raise RuntimeError(f"rows and characters written: {written}; loaded: {arrived}")
    return loaded


def partition_layout(crime: DataFrame) -> DataFrame:
    """Complaint columns with the partition columns last and blank partition values as NULL."""
    others = [c for c in crime.columns if c not in PARTITION_COLUMNS]
    return crime.select(*others, *[blank_to_null(c).alias(c) for c in PARTITION_COLUMNS])


def write_crime_partitioned(spark: SparkSession, crime: DataFrame, table: str,
                            path: str) -> DataFrame:
    """Write complaints partitioned by category then borough, register partitions, read back.

    After registering the folders found on storage, the catalog's partition
    list must cover every partition value written (a metadata check, no
    data scan).
    """
    write_partitioned(partition_layout(crime), table, path, PARTITION_COLUMNS)
    recover_partitions(spark, table)
    copy = spark.table(table)
    listed = list_partitions(spark, table).count()
    written = copy.select(*PARTITION_COLUMNS).distinct().count()
    if listed < written:
        raise RuntimeError(f"{table}: {written} partitions written but {listed} registered")
    return copy


def crime_sampled_partitioned(spark: SparkSession, crime: DataFrame, table: str,
                              path: str, fraction: float = SAMPLE_FRACTION,
                              seed: str = SAMPLE_SEED) -> DataFrame:
    """Keyed 2% sample of complaint numbers, written partitioned and read back.

    The setup probe is then run on the copy, where the category and borough
    predicates prune to one partition folder, and must agree with the number of
    matching rows that was counted while the copy was written.
    """
    seen = Observation(f"written_{table}")
    matching = F.count_if(F.coalesce(setup_probes()["crime"], F.lit(False)))
    sample = keyed_sample(crime, "cmplnt_num", fraction, seed).observe(seen, matching.alias("matching"))
    copy = write_crime_partitioned(spark, sample, table, path)
    on_copy, on_source = crime_probe_ci(copy).count(), seen.get["matching"]
    if on_copy != on_source:
        raise RuntimeError(f"probe on {table} found {on_copy} rows, the source sample {on_source}")
    return copy


def partition_row_counts(partitioned: DataFrame) -> DataFrame:
    """Rows per (category, borough) partition; reads only partition values and row counts."""
    return partitioned.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def crime_probe_ci(crime: DataFrame, category: str = "misdemeanor",
                   borough: str = "bronx") -> DataFrame:
    """Complaints whose category and borough equal the parameters, ignoring case."""
    return filter_ci(crime, law_cat_cd=category, borough=borough)


def jobs_agency_match(jobs: DataFrame, substring: str = "HOUSING") -> DataFrame:
    """Job posting rows whose agency contains ``substring`` (case-sensitive)."""
    return jobs.where(F.col("agency").contains(substring))


def dated_evictions(evictions: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` eviction rows that carry an execution date, for a look at the data."""
    return preview(evictions.where(blank_to_null("executed_date").isNotNull()), n)
