"""ordermart: batch and streaming analytics of marketplace order data on Apache Spark.

The library loads customer, order and payment files into validated raw tables,
cleans them into a staging layer, and builds marts for daily revenue and per-person
purchase history, with cohort, revenue, fulfilment and data-quality queries on top.
Every transformation is a function over Spark DataFrames; tables are written only by
``plans.warehouse`` and its users (``plans.refresh``, ``plans.incremental`` and the
streaming jobs), always to new version folders published by commit files.
"""

__version__ = "0.1.0"
