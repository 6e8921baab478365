SELECT chart_history.*, CASE
    WHEN chart_name IS NULL THEN 'null_chart_name'
    WHEN chart_date IS NULL THEN 'null_chart_date'
    WHEN position IS NULL THEN 'null_position'
    WHEN song_title IS NULL THEN 'null_song_title'
    WHEN artist IS NULL THEN 'null_artist'
    WHEN chart_length IS NULL THEN 'unknown_chart'
    WHEN position NOT BETWEEN 1 AND chart_length THEN 'bad_position'
END AS reason
FROM chart_history LEFT JOIN chart_catalog USING (chart_name)
WHERE reason IS NOT NULL
