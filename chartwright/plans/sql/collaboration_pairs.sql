WITH names AS $song_names
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_songs, min(a.first_date) AS first_date
FROM names a JOIN names b USING (song_title, artist)
WHERE a.name < b.name
GROUP BY ALL
