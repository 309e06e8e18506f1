"""Reports on data quality and the effects of cleaning.

Each is a DataFrame transformation with a ``(spark, data_dir)`` entry point that runs it on
lakehouse tables or directly on a directory of extracts.
"""
