WITH credited AS (
    SELECT *, chart_date - lag(chart_date)
        OVER (PARTITION BY artist_name ORDER BY chart_date) AS absence
    FROM (SELECT *, unnest(list_distinct(artists)) AS artist_name FROM $scored_history)
    WHERE artist_name <> ''
)
SELECT artist_name, min(chart_date) AS first_date, max(chart_date) AS last_date,
       count(DISTINCT chart_name) AS n_charts, count(DISTINCT (song_title, artist)) AS n_songs,
       count(*) AS n_entries, min(position) AS peak_position,
       count(DISTINCT (song_title, artist)) FILTER (position <= 10) AS top_ten_songs,
       count(DISTINCT (song_title, artist)) FILTER (position = 1) AS number_one_songs,
       nullif(max(absence), 0)::INT AS longest_absence_days
FROM credited
GROUP BY artist_name
