"""retailspark: commerce analytics on Spark DataFrames.

Profiles and cleans the raw shop tables, builds five data marts, answers
business questions on top of them and forecasts daily revenue and cost.
Every job is a lazy DataFrame plan; call it with ``(spark, data_dir)`` or
with a :class:`retailspark.sources.catalog.Catalog`.
"""

__version__ = "0.1.0"
