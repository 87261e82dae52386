"""Reference SQL (DuckDB dialect) stating what some queries return."""
