SELECT chart_name, song_title, artist, min(chart_date) AS debut, count(*) AS n_entries,
       sum(1 / position) AS position_score,
       sum((chart_length + 1 - position) / chart_length) AS longevity_score,
       sum(ln(chart_length + 1) - ln(position + 1)) AS overall_score
FROM (SELECT chart_name, chart_date, unnest(entries, recursive := true) FROM $first_messages)
JOIN chart_catalog USING (chart_name)
WHERE position BETWEEN 1 AND chart_length
GROUP BY ALL
