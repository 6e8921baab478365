-- SQL cannot read HTML, so this needs the result of page_slots as the table parsed_slots.
WITH filled AS (
    SELECT *, if(
        regexp_full_match(position_text, '[+-]?[0-9]+'), try_cast(position_text AS INT), NULL
    ) AS position,
    row_number() OVER (PARTITION BY run_id, chart_name, chart_date ORDER BY slot) AS n
    FROM parsed_slots JOIN chart_catalog USING (chart_name)
    WHERE position_text IS NOT NULL AND title_text IS NOT NULL AND artist_text IS NOT NULL
)
SELECT *, coalesce(position = chart_length, false) OR n = chart_length AS stops
FROM filled
QUALIFY n <= coalesce(min(n) FILTER (stops) OVER (PARTITION BY run_id, chart_name, chart_date), n)
