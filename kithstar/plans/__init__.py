"""Predefined queries over a dataset directory.

Every public function in this package's modules takes `(spark, data_dir)` and returns a DataFrame of
scalar columns; id lists are returned as comma-separated strings. Jobs write their files to the
application's scratch directory. Where a query can be expressed in SQL, `sql/<name>.sql` provides an
independent reference implementation for DuckDB.
"""
