"""Migrate, query and maintain a staff database with Spark."""
