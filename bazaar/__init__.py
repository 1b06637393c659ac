"""bazaar: marketplace order analytics as composable Spark DataFrame operators.

Raw order tables become bronze and silver layers, an order fact, daily KPI, seller and
customer RFM marts; quality checks gate publication; business measures and A/B
experiments are evaluated as distributed aggregations.  Every operator takes and returns
DataFrames (or Columns) and never creates or stops a SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
