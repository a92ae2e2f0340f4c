"""Registry data drops to analysis-ready tables, as Spark DataFrame jobs."""
