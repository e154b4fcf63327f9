"""Batch jobs. Each reads the sources under ``data_dir`` and returns its main result.

Jobs that also persist tables or models take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with DuckDB reference queries for
its exactly defined results. The tests compare job output against these queries.
"""
