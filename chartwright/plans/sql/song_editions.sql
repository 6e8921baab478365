-- Each song's best position per edition of a chart.
SELECT chart_name, chart_date, song_title, artist, min(position) AS position,
       dense_rank() OVER (PARTITION BY chart_name ORDER BY chart_date) AS edition,
       chart_date = max(chart_date) OVER (PARTITION BY chart_name) AS is_last
FROM $history_dedup
GROUP BY chart_name, chart_date, song_title, artist
