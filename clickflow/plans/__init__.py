"""Predefined reports and pipelines over a directory of Parquet tables.

Every public function in the topic modules takes ``(spark, data_dir)`` and returns a DataFrame.
Any writes go to a new database in the shared directory. Where a result can be expressed in SQL, the
sibling ``<topic>_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
