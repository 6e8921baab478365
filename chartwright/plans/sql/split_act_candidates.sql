SELECT chart_name, min(artist_name) AS first_name, list(artist_name ORDER BY artist_name) AS names,
       n_entries, round(overall_points, 6) AS overall_points
FROM $artist_points
GROUP BY ALL
HAVING count(*) > 1
