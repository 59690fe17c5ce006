"""gridspark: smart-meter analytics on Spark.

DataFrame-in, DataFrame-out operators that clean and incrementally load
daily meter readings, validate delivered tables, build the analytic table,
compute network, finance and customer-service reports, rank meters by
suspicion of fraud and backtest next-day demand forecasts.

Layout:

* ``gridspark.sources``   - declared schemas, readers, sinks and the Parquet store
* ``gridspark.functions`` - column expressions (value parsing, calendar, ratios)
* ``gridspark.operators`` - cleaning, quality rules, joins, reports, features,
  metrics, fraud and forecast models
* ``gridspark.plans``     - end-to-end jobs over a folder of delivered tables
* ``gridspark.streaming`` - delivery-by-delivery ingestion with Structured Streaming
"""

__version__ = "0.1.0"
