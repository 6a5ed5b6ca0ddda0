"""payprep: Spark jobs that turn labelled card-payment tables into model-ready data.

Load exported CSV files or landed tables, profile and clean them, encode
categories and standardise amounts, report class imbalance, and resample and
split exactly and reproducibly, all as DataFrame operations that scale out
with the cluster.
"""

__version__ = "0.1.0"
