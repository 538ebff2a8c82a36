"""Jobs over a folder of tables: each takes (spark, base) and returns a DataFrame.

``base`` is a folder holding ``<table>.parquet`` files.  Check SQL for
DuckDB over the same tables (registered as views under their names) sits
beside each job as a ``*_SQL`` constant and serves as an independent check.
"""
