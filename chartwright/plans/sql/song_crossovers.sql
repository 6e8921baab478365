WITH weeks AS $history_dedup, arrivals AS (
    SELECT song_title, artist, chart_name, min(chart_date) AS debut, min(position) AS peak_position
    FROM weeks GROUP BY ALL
), spread AS (
    SELECT *, first_value(chart_name) OVER song AS origin_chart,
        min(debut) OVER song AS origin_debut
    FROM arrivals
    WINDOW song AS (PARTITION BY song_title, artist ORDER BY debut, chart_name)
)
SELECT song_title, artist, spread.chart_name, origin_chart, debut,
       (debut - origin_debut)::INT AS lag_days,
       first(position ORDER BY chart_date DESC, position) AS origin_position, peak_position
FROM spread JOIN weeks USING (song_title, artist)
WHERE spread.chart_name <> origin_chart AND weeks.chart_name = origin_chart AND chart_date <= debut
GROUP BY ALL
