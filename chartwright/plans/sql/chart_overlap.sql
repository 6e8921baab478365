WITH songs AS (
    SELECT *, count(*) OVER (PARTITION BY chart_name) AS n_songs
    FROM (SELECT DISTINCT chart_name, song_title, artist FROM $history_dedup)
)
SELECT a.chart_name AS chart_a, b.chart_name AS chart_b, a.n_songs AS songs_a, b.n_songs AS songs_b,
       count(*) AS shared_songs, count(*) / (a.n_songs + b.n_songs - count(*)) AS jaccard
FROM songs a JOIN songs b USING (song_title, artist)
WHERE a.chart_name < b.chart_name
GROUP BY 1, 2, 3, 4
