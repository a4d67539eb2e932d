"""End-to-end jobs over the click and taxi logs.

Each public job takes ``(spark, data_dir)`` - a folder holding the landed
tables as Parquet (``ad_train``, ``ad_test``, ``taxi_train``, ``taxi_test``)
- and returns a DataFrame.
"""
