"""ahuflow: sensor time-series preparation, scoring and transfer learning on Spark.

Air-handling units log outdoor conditions, controls and supply-air temperature once a
minute.  The package aligns those logs, builds scaled and chronologically split training
tables, trains and transfers small dense regressors, and compares models by calibration
error and by their response densities at each control level.  Every step is a Spark
DataFrame plan; Python runs inside tasks only for the network arithmetic.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
