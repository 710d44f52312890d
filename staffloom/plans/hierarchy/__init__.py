"""Direct and transitive reporting relationships in the legacy employee table."""
