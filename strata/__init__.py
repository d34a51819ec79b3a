"""strata: Spark-native analysis jobs over relational, crime, housing and headline tables.

Every job takes and returns DataFrames (or a SparkSession and a folder of
Parquet tables) and runs on Spark SQL, MLlib or Arrow batches.  Where Spark's
defaults answer differently from the databases and statistics tools the jobs
come from (null ordering, null-safe joins, average ranks, Oracle INITCAP,
exact decimal rounding, NumPy histogram edges), the job states and implements
the rule it follows.
"""

__all__ = ["session"]
