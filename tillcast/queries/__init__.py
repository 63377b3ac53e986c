"""Every job exposed as a ``(spark, data_dir) -> DataFrame`` function over Parquet tables.

These functions only wire tables to operators, models and jobs. Each job writes to a new
``Workspace`` in the shared checkpoint folder, so inputs are never modified and runs are isolated.
The files in ``sql`` provide equivalent reference queries in plain SQL; see ``definitions``.
"""
