"""tessera: analytics over student, energy, materials, weather and text tables on Spark.

Every operator is a function from DataFrames to a DataFrame (or a small fitted
summary), expressed with the DataFrame API so Catalyst plans the work.  Job
functions named ``*_job`` take ``(spark, tables_dir)`` and read the raw tables
from that folder.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
