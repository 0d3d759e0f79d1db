"""ETL, data quality checks and analytics for an online shop, built on Apache Spark."""
