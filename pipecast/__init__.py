"""pipecast: sales-pipeline analytics and revenue forecasting on Spark.

Cleans periodic CRM exports into opportunity histories, labels open deals with
their outcome and time to close, scores them with a stage rule of thumb or with
fitted models, and backtests monthly and fiscal-quarter revenue forecasts.
"""

__version__ = "0.1.0"
