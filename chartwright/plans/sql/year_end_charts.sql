WITH songs AS (
    SELECT chart_name, year(chart_date)::INT AS chart_year, song_title, artist,
           sum(chart_length + 1 - position)::BIGINT AS points, count(*) AS n_entries,
           min(position) AS peak_position
    FROM $scored_history GROUP BY ALL
)
SELECT chart_name, chart_year,
       row_number() OVER (
           PARTITION BY chart_name, chart_year
               ORDER BY points DESC, peak_position, song_title, artist
       )::INT AS year_rank,
       song_title, artist, points, n_entries, peak_position
FROM songs
QUALIFY year_rank <= 100
