"""Named jobs over the raw tables of a dataset folder.

Each job is a function ``(spark, base_dir) -> DataFrame``; ``base_dir`` holds
one ``<table>.parquet`` per input table. Jobs with an exactly stated result
carry a DuckDB SQL constant (``*_SQL``) over the same tables, used by the
tests as an independent statement of what the job returns.
"""
