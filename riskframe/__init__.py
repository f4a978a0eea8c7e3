"""riskframe: entity-level feature engineering and credit-risk scoring on Spark.

The library rolls transaction, balance and event tables up to one row per
customer, chooses missing-value treatments, bins and selects features against
a label, builds reproducible training sets, trains and compares Spark ML
models on tables split by rows or by columns between data owners, and scores
requests in batch or as a stream.

Layout:

* ``sources``   - table loading with declared schemas, CSV, catalog tables, model store
* ``functions`` - column expressions (safe division, bins, seeded hashes, calendar parts)
* ``operators`` - reusable DataFrame operators (roll-ups, encoders, fills, binning,
  sampling, selection, metrics, models)
* ``plans``     - named end-to-end jobs over the raw tables, one function per job
* ``streaming`` - Structured Streaming scoring of request logs
"""

__version__ = "0.1.0"
