WITH songs AS (
    SELECT chart_name, song_title, artist, min(chart_date) AS debut,
           sum(position_score) AS position_score, sum(longevity_score) AS longevity_score,
           sum(overall_score) AS overall_score
    FROM $scored_history GROUP BY ALL
)
SELECT chart_name,
       row_number() OVER (PARTITION BY chart_name
           ORDER BY debut, song_title, artist) - 1 AS song_id,
       song_title, artist, debut,
       least(greatest(year(debut) // 10 * 10, 1960), 2020) || 's' AS decade,
       (year(debut) // 10 * 10) || 's' AS calendar_decade,
       position_score, longevity_score, overall_score
FROM songs
