"""tractflow: raw city records to tract-level model tables and tuned regressors, on Spark.

The library turns delimited or Parquet city sources (census tracts, block
coordinates, evictions, police complaints, school outcomes, job postings) into
yearly and spatial aggregates, joins them into an analytics base table, and
prepares, splits and models that table. Every pass over the data is a Spark
DataFrame job; only parameters and summary statistics reach the driver.

Subpackages:

* ``sources``   - table schemas, readers, writers and catalog helpers
* ``functions`` - column expressions: text parsing, keys, keyed hashes
* ``operators`` - reusable relational and spatial operators
* ``plans``     - the composed queries, base table, quality, features, splits
* ``models``    - regression estimators, tuning and evaluation
* ``streaming`` - incremental versions of the yearly counts
"""

__version__ = "0.1.0"
