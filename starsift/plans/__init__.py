"""Predefined queries over a directory of tables; each is a function of ``(spark, data_dir)``.

Queries that write files or persist state use a new scratch directory. To choose the location,
call the underlying job directly.
"""
