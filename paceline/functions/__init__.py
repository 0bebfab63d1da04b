"""Column expressions shared by reporting and ingestion."""
