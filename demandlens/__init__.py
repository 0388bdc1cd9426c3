"""demandlens: find what drives demand and model it across many time series at once.

Mixed-frequency indicator feeds and demand releases become aligned monthly panels per
market; from them the library computes growth, seasonality, static, rolling and lagged
correlations, principal components and rolling regressions, fits and validates
regression models in time order, backtests coefficient tables and runs what-if
scenarios. Every operator is a function from Spark DataFrames to Spark DataFrames.
"""

__version__ = "0.1.0"
