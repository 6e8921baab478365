WITH weeks AS (
    SELECT chart_name, chart_date, generate_series(1, chart_length)::INT[] AS expected,
           coalesce(list(position) FILTER (entry_id IS NOT NULL), []) AS held
    FROM charts JOIN chart_catalog USING (chart_name) LEFT JOIN entries USING (chart_id)
    GROUP BY chart_name, chart_date, chart_length
), checked AS (
    SELECT chart_name, chart_date, len(held) AS n_entries,
           [p FOR p IN expected IF p NOT IN held] AS missing_positions,
           [p FOR p IN expected IF len([q FOR q IN held IF q = p]) > 1] AS repeated_positions,
           list_sort([p FOR p IN list_distinct(held) IF p NOT IN expected]) AS stray_positions
    FROM weeks
)
SELECT * FROM checked WHERE len(missing_positions || repeated_positions || stray_positions) > 0
