"""Schemas and constraints for the legacy extracts, the staff database and its feeds."""
