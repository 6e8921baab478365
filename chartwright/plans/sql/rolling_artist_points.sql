SELECT artist_name, chart_week, points AS week_points,
       sum(points) OVER (career RANGE INTERVAL 357 DAY PRECEDING) AS year_points,
       sum(points) OVER career AS career_points
FROM $weekly_points
WINDOW career AS (PARTITION BY artist_name ORDER BY chart_week)
