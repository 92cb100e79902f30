"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Queries call the jobs and operators with fixed parameters. Any output is written to a new directory
under ``spark.checkpoint.dir`` that exists for the lifetime of the application. Each module's
``_sql`` counterpart contains equivalent DuckDB SQL, which the tests use as a reference.
"""
