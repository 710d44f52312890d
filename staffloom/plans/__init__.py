"""Batch jobs, organized into one package per functional area.

In each package, ``queries`` contains entry points that take a session and a folder of extracts, and
``sql`` contains the equivalent DuckDB queries that the tests use as a reference.
"""
