"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under the shared
``spark.checkpoint.dir``. Encoding and training jobs additionally take a ``prepared_dir``, from
which they read a stored corpus, its text rules and its vocabulary.

Each job module has a companion ``_sql`` module with equivalent DuckDB queries, which the tests
use as reference implementations.
"""
