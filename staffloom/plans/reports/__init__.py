"""Reports on staffing, phone numbers and account recovery answers."""
