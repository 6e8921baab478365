SELECT chart_name, chart_date, position, song_title, artist
FROM $page_entries
QUALIFY run_id = min(run_id) OVER (PARTITION BY chart_name, chart_date)
