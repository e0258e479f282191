"""lineforge: layout-driven ingestion of supplier flat-file deliveries on Spark."""
