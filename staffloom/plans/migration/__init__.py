"""Migrate the flat legacy HR tables and the directory export to the normalized staff database."""
