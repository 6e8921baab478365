WITH weeks AS $song_editions
SELECT chart_name, now.chart_date, song_title, artist, now.position,
       min(past.position) FILTER (past.edition = now.edition - 1) AS last_position,
       min(past.position) AS peak_position, count(*) AS weeks_on_chart,
       CASE
           WHEN weeks_on_chart = 1 THEN 'new'
           WHEN last_position IS NULL THEN 're_entry'
           WHEN now.position < last_position THEN 'up'
           WHEN now.position > last_position THEN 'down'
           ELSE 'same'
       END AS move
FROM weeks now JOIN weeks past USING (chart_name, song_title, artist)
WHERE past.edition <= now.edition
GROUP BY chart_name, now.chart_date, song_title, artist, now.position
