"""casewise: case-level risk modelling on Spark.

Cleans a line-list of case records, derives and selects features, encodes and
imputes them, trains and tunes classifiers with MLlib, and reports on model
scores.  Every step is a Spark DataFrame transformation; every report comes
back as a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
