"""The named analytical jobs.

Each job is ``job(spark, root, ...) -> DataFrame``: it reads the raw tables
under ``root`` with their declared schemas, composes operators and returns a
lazy DataFrame; nothing is computed until the caller acts on it.
"""
