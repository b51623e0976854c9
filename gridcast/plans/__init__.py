"""Racing jobs and reports, built from the operators.

A function that takes `(spark, data_dir)` runs a complete job on a data directory and returns its result. Jobs
that persist data also take `output_dir`, which defaults to a scratch directory. The `*_sql` modules
reimplement the exact results in DuckDB SQL as an independent reference for the tests.
"""
