"""Apply the application's row-level changes to the stored tables, one batch per change feed."""
