SELECT chart_name, chart_date, position, song_title, artist, count(*) OVER place AS n_rows
FROM chart_history JOIN chart_catalog USING (chart_name)
WHERE chart_date IS NOT NULL AND song_title IS NOT NULL AND artist IS NOT NULL
  AND position BETWEEN 1 AND chart_length
WINDOW place AS (PARTITION BY chart_name, chart_date, position)
QUALIFY row_number() OVER (place ORDER BY song_title, artist) = 1
