WITH fresh AS $stream_upsert_snapshots
SELECT chart_name, chart_date, position, song_title, artist, message_id FROM fresh
UNION ALL
SELECT * EXCLUDE (entry_id), NULL FROM $store_to_history
    ANTI JOIN fresh USING (chart_name, chart_date)
