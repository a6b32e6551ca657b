"""tickcast: market-price forecasting analytics as Spark DataFrame jobs.

The package turns landed market data, model run history, the model registry's
stage log and the scoring service's logs into DataFrames: decoding and
snapshotting, quality gates and profiles, feature tables, MLlib training and
evaluation, run and registry analytics, batch and stream scoring, drift state
and alert rules. Every function takes DataFrames (or a folder of tables) and
returns DataFrames, so jobs compose with ``DataFrame.transform`` and Catalyst
plans them end to end.
"""

__all__ = ["session", "spec"]
