"""Jobs that ingest CSV exports and the product feed into the warehouse."""
