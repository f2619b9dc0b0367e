"""Readers, writers and catalog helpers.

Raw sources arrive either as delimited text (CSV/TSV, optionally gzip) or as
Parquet. Both are read with the declared schema, so a file whose columns are
missing or out of place fails loudly instead of shifting values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractflow.sources.schemas import SOURCES


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_sources(spark: SparkSession, root: str,
                 names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazily read several sources from one folder; nothing is scanned yet."""
    return {name: read_source(spark, root, name) for name in (names or SOURCES)}


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True, quoted: bool = False,
                   line_sep: str | None = None) -> DataFrame:
    """Scan a folder of CSV/TSV files (plain or ``.gz``) with a declared schema.

    Each file's header line is skipped. Columns bind by position; short rows
    are padded with NULL, extra fields are ignored and values that do not fit
    a numeric column become NULL. Raw text sources declare no quote character,
    so quoting is off unless ``quoted`` is set.
    """
    reader = (spark.read.schema(schema)
              .option("sep", sep)
              .option("header", header)
              .option("enforceSchema", True)
              .option("mode", "PERMISSIVE")
              .option("quote", '"' if quoted else ""))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


# Quoted delimited text: each value is enclosed in quotes, quotes inside are doubled, and line breaks
# and outer spaces belong to the value.
QUOTED_TEXT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A file with line breaks inside values is read by one task, so files are kept short.
ROWS_PER_TEXT_FILE = 500_000


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Write ``df`` as quoted delimited text with header lines, replacing earlier output.

    Any text survives: separators, quotes, line breaks, outer spaces, all of Unicode.
    Missing and blank values are written alike.
    """
    (df.write.mode("overwrite").options(**QUOTED_TEXT, sep=sep, compression=compression, quoteAll="true",
                                        emptyValue="", maxRecordsPerFile=ROWS_PER_TEXT_FILE).csv(path))


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\t", "\\t") + "'"


def ensure_database(spark: SparkSession, db: str) -> bool:
    """Create database ``db`` if absent and confirm that it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}")
    return spark.catalog.databaseExists(db)


def register_table(spark: SparkSession, db: str, name: str, schema: StructType, path: str,
                   fmt: str = "csv", sep: str = ",", header: bool = True,
                   quoted: bool = False) -> bool:
    """Drop and recreate external table ``db.name`` over ``path``; confirm it is listed.

    ``fmt`` is ``csv`` for delimited text (``sep`` picks the delimiter; the
    header line is skipped; quoting is off unless the files come from ``write_delimited``,
    which ``quoted`` says) or ``parquet``. No data is read.
    """
    table = f"{_quote(db)}.{_quote(name)}"
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if fmt == "csv" and quoted:
        given = QUOTED_TEXT | {"sep": sep, "mode": "FAILFAST"}
        text = ", ".join(f"'{k}' = {_literal(v)}" for k, v in given.items())
        options = f"OPTIONS ({text})"
    elif fmt == "csv":
        options = (f"OPTIONS (sep '{sep}', header '{str(header).lower()}', quote '', "
                   "mode 'PERMISSIVE')")
    else:
        options = ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {fmt} {options} LOCATION '{location}'")
    return spark.catalog.tableExists(f"{db}.{name}")


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Names of the tables in ``db``."""
    return sorted(t.name for t in spark.catalog.listTables(db))


def write_partitioned(df: DataFrame, table: str, path: str, by: list[str]) -> None:
    """Write ``df`` as Parquet partitioned by ``by`` and register it as ``table``.

    Rows are rebalanced on the partition columns before the write: adaptive
    execution splits a very large partition value (a borough holding a third
    of all rows) over several tasks and merges small ones, so files come out
    near ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` instead of one
    huge file per hot value or many tiny files per task. The partitioning is
    a hash of the row's partition values, so retried tasks write the same
    rows. An existing table at the same name and location is replaced.
    """
    (df.hint("rebalance", *by)
       .write.mode("overwrite").format("parquet").partitionBy(*by)
       .option("path", path).saveAsTable(table))


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the partition folders found on storage for ``table``."""
    spark.catalog.recoverPartitions(table)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """One row per registered partition, as ``SHOW PARTITIONS`` prints it."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def read_partitioned(spark: SparkSession, table: str, where=None) -> DataFrame:
    """Scan a partitioned table; predicates on partition columns prune folders."""
    df = spark.table(table)
    return df.where(where) if where is not None else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV (no index column), replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headed CSV; with no schema the types are inferred (one extra scan)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
