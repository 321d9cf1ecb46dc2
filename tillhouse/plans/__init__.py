"""Query entry points.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains the ``<table>.parquet`` inputs.
"""
