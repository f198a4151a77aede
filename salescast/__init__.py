"""salescast: weekly sales analytics and demand forecasting on Spark.

Daily sale rows are rolled up to SKU-weeks, enriched with hierarchy averages,
calendar and history features, encoded and scaled, and fed to MLlib
regressors and to per-series forecasters (closed-form ARIMA orders, an LSTM
and an additive trend/seasonality model) that run over every series at once.
Every operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
