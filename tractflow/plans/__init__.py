"""Composed queries: yearly and spatial aggregates, the base table, data quality,
features, splits and source setup."""

from importlib import resources


def expected_sql(name: str) -> str:
    """SQL text that states what query ``name`` returns, over views named like the sources.

    These statements are kept beside the queries as an independent statement
    of their results; the test suite runs them on DuckDB and compares.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
