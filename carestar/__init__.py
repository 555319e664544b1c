"""carestar: health-service activity extracts loaded into a star schema and
analysed for a dashboard, as Spark DataFrame jobs."""
