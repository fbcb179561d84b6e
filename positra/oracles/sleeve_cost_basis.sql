-- Independent DuckDB statement of what the sleeve_cost_basis job returns.
SELECT SUM(cost_basis) AS total_cost_basis FROM star
WHERE asset_class = 'Fixed Income' AND position_date = DATE '2024-12-31'
