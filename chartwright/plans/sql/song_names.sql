-- One row per song and distinct non-empty name.
SELECT song_title, artist, min(chart_date) AS first_date,
       unnest([name FOR name IN list_distinct($credit_names) IF name <> '']) AS name
FROM chart_history
WHERE song_title IS NOT NULL AND artist IS NOT NULL
GROUP BY song_title, artist
