-- Each name's shared longevity points per week, over all charts.
SELECT chart_date - ((dayofweek(chart_date) + 1) % 7)::INT AS chart_week, artist_name,
       sum(longevity_score / len(artists)) AS points, count(DISTINCT chart_name) AS n_charts
FROM (SELECT *, unnest(artists) AS artist_name FROM $scored_history)
WHERE artist_name <> ''
GROUP BY ALL
