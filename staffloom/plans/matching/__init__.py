"""Matching beyond exact keys: duplicate employees, unmatched accounts, departments and titles."""
