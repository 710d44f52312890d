"""Pre- and post-migration audits for data quality, data loss and consistency."""
