"""matchfold: consolidate sports-betting feeds into one wide per-match table on Spark.

Three raw feeds land as Parquet objects: settled bets, odds ticks and match-result
versions.  Each object is reduced to one row per match and folded into a stored
27-column table keyed by ``MatchId`` with a per-feed merge policy:

* bets add turnover and win/loss,
* match results overwrite with non-null values,
* odds keep the oldest opening quote and the newest closing quote.

The package is organised as

* ``functions``  - column expressions (amount parsing, key decoding, predicates),
* ``operators``  - DataFrame -> DataFrame building blocks (schema checks, filters,
  ordered aggregates, keyed merges),
* ``sources``    - feed scans and the versioned snapshot store,
* ``plans``      - whole jobs: feed reductions, the arrival-order fold, notification
  handling, reports and data-quality checks,
* ``streaming``  - Structured Streaming versions of the jobs,
* ``jobs``       - one runnable job per name, ``(spark, tables_dir) -> DataFrame``; also
  ``python -m matchfold <job> <tables_dir>``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
