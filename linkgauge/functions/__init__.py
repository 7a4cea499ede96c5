"""Column functions composed from Spark built-ins so they benefit from code generation."""
