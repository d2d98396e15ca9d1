"""Data quality checks that report problems in the extracts and data the export would drop or corrupt."""
