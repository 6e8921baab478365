WITH fresh AS (
    SELECT chart_name, chart_date, position, song_title, artist
    FROM $page_entries
    SEMI JOIN (FROM $wanted_weeks WHERE mode = 'all') USING (chart_name, chart_date)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY chart_name, chart_date)
)
SELECT *, true AS reloaded FROM fresh
UNION ALL
SELECT * EXCLUDE (entry_id), false FROM $store_to_history
    ANTI JOIN fresh USING (chart_name, chart_date)
