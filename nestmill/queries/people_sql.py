"""DuckDB reference SQL for the queries in ``people``."""

OVER_AGE = "SELECT name, age FROM people WHERE age > 20"
