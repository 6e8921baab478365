SELECT chart_week,
       row_number() OVER (
           PARTITION BY chart_week ORDER BY round(points, 9) DESC, artist_name
       )::INT AS artist_rank,
       artist_name, points, n_charts
FROM $weekly_points
QUALIFY artist_rank <= 100
