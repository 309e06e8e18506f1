"""Sales reports and models built on the silver tables and the star schema.

Each is a DataFrame transformation with a ``(spark, data_dir)`` entry point that runs it on
lakehouse tables or directly on a directory of extracts.
"""
