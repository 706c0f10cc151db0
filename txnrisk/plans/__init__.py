"""Named queries. Each takes `(spark, data_dir)`, reads `<data_dir>/<table>.parquet` and returns a DataFrame.

Queries that publish outputs write them to a new directory under `spark.checkpoint.dir`. Each module has a companion
`_sql` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
