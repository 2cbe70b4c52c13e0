"""Spark-native analytics for instalment credit portfolios and supermarket basket data.

Every public function takes and returns Spark DataFrames (or a SparkSession and a folder of
tables) and builds one lazy plan; nothing pulls fact rows to the Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
