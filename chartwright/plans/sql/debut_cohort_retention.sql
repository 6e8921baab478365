WITH aged AS (
    SELECT *, min(chart_date) OVER (PARTITION BY chart_name, song_title, artist) AS debut,
           max(chart_date) OVER (PARTITION BY chart_name) AS chart_end
    FROM $history_dedup
), songs AS (
    SELECT chart_name, debut, chart_end, list((chart_date - debut) // 7) AS ages
    FROM aged GROUP BY chart_name, song_title, artist, debut, chart_end
)
SELECT chart_name, year(debut)::INT AS debut_year, age::INT AS age_weeks, count(*) AS n_observed,
       count(*) FILTER (age IN ages) AS n_charting, n_charting / n_observed AS retention
FROM (SELECT *, unnest(range(53)) AS age FROM songs)
WHERE age <= (chart_end - debut) // 7
GROUP BY 1, 2, 3
