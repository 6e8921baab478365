SELECT entry_id, chart_name, chart_date, position, song_title, artist
FROM entries JOIN charts USING (chart_id)
