SELECT chart_name, artist_name, list(song_id ORDER BY song_id) AS song_ids, min(debut) AS debut
FROM (SELECT *, unnest(artists) AS artist_name FROM $song_base)
GROUP BY ALL
