SELECT chart_name, chart_date, count(*) AS n_songs, count(*) FILTER (move = 'new') AS n_new,
       count(last_position) AS n_stayed, n_songs - n_new - n_stayed AS n_returned,
       lag(count(*), 1, 0)
           OVER (PARTITION BY chart_name ORDER BY chart_date) - n_stayed AS n_dropped,
       avg(abs(position - last_position)) AS mean_move
FROM $weekly_movement
GROUP BY chart_name, chart_date
