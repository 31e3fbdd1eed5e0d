"""DataFrame -> DataFrame operators, grouped by kind of work."""
