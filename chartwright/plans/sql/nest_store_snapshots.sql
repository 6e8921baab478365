SELECT chart_name, chart_date, coalesce(
    list({'position': position, 'song_title': song_title, 'artist': artist}
        ORDER BY position, entry_id)
        FILTER (entry_id IS NOT NULL),
    []
) AS entries
FROM charts LEFT JOIN entries USING (chart_id)
GROUP BY chart_id, chart_name, chart_date
