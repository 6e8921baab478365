WITH weeks AS (
    SELECT chart_name, chart_date, list((position, song_title, artist) ORDER BY position) AS ranked
    FROM $history_dedup GROUP BY ALL
)
SELECT chart_name, chart_date,
       min(chart_date) OVER (PARTITION BY chart_name, ranked) AS original_date,
       len(ranked) AS n_entries
FROM weeks
QUALIFY chart_date > original_date
