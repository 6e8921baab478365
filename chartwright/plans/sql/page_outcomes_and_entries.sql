-- What loading does with responses of which each week has one, such as archived_responses.
SELECT chart_name, chart_date, outcome, position, song_title, artist
FROM $page_status
ANTI JOIN charts USING (chart_name, chart_date)
LEFT JOIN $page_entries USING (run_id, chart_name, chart_date)
UNION ALL
SELECT chart_name, chart_date, 'already_stored', NULL, NULL, NULL
FROM raw_pages SEMI JOIN charts USING (chart_name, chart_date)
