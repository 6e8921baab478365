WITH acts AS (
    SELECT names.chart_name, song_ids, min(names.debut) AS debut,
           list(artist_name ORDER BY list_position(artists, artist_name)) AS name_parts
    FROM $artist_songs names
    JOIN $song_base songs ON songs.chart_name = names.chart_name AND song_id = song_ids[1]
    GROUP BY ALL
)
SELECT chart_name, name_parts[1] AS first_name, array_to_string(name_parts, ' and ') AS act_name,
       name_parts, song_ids, debut
FROM acts
