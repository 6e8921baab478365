SELECT chart_name,
       row_number() OVER (
           PARTITION BY chart_name ORDER BY min(chart_date), song_title, artists
       ) - 1 AS song_id,
       song_title, artists, min(chart_date) AS debut
FROM $scored_history
GROUP BY chart_name, song_title, artists
