"""Entry points for every analysis and job. Each takes a SparkSession and a data directory and returns one DataFrame.

The data directory holds each input table as `<name>.parquet`. Functions that write files take an optional
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each module has a matching `*_sql`
module with equivalent DuckDB SQL queries, which the tests use as the reference implementation.
"""
