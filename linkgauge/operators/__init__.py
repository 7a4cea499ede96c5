"""DataFrame operators: bronze, silver and gold transformations, and their skew-safe utilities."""
