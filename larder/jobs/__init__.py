"""Batch jobs that keep the lakehouse tables up to date.

Each job takes a :class:`~larder.lakehouse.Lakehouse`, is idempotent and can restart at any point.
The accompanying ``(spark, data_dir)`` functions run the jobs on an extract directory in a
scratch lakehouse and return the stored results.
"""
