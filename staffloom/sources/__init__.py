"""Table storage and readers for extracts, remote databases and directory dumps."""
