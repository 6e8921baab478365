WITH totals AS (SELECT name, count(*) AS total FROM $song_names GROUP BY name HAVING total >= 3)
SELECT name_a, name_b, n_songs AS shared_songs, n_songs / (a.total + b.total - n_songs) AS jaccard
FROM $collaboration_pairs JOIN totals a ON a.name = name_a JOIN totals b ON b.name = name_b
WHERE 5 * n_songs >= 4 * (a.total + b.total - n_songs)
