SELECT * FROM $stream_ingest_pages
SEMI JOIN (FROM $wanted_weeks WHERE mode = 'range' AND NOT refused) USING (chart_name, chart_date)
