SELECT chart_name, artist_name, count(DISTINCT (chart_date, position)) AS n_entries,
       sum(position_score / len(artists)) AS position_points,
       sum(longevity_score / len(artists)) AS longevity_points,
       sum(overall_score / len(artists)) AS overall_points
FROM (SELECT *, unnest(artists) AS artist_name FROM $scored_history)
GROUP BY ALL
