-- Independent DuckDB statement of what the canonical_positions job returns.
SELECT * FROM canonical
