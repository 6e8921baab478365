WITH tops AS (
    SELECT *, lag([song_title, artist]) OVER (PARTITION BY chart_name ORDER BY chart_date) AS before
    FROM $history_dedup WHERE position = 1
), reigns AS (
    SELECT *, count(*) FILTER ([song_title, artist] IS DISTINCT FROM before) OVER (
        PARTITION BY chart_name ORDER BY chart_date
    )::INT AS reign_no
    FROM tops
)
SELECT chart_name, reign_no, song_title, artist, min(chart_date) AS first_date,
       max(chart_date) AS last_date, count(*) AS n_weeks,
       first(before[1] ORDER BY chart_date) AS previous_title,
       first(before[2] ORDER BY chart_date) AS previous_artist
FROM reigns
GROUP BY ALL
