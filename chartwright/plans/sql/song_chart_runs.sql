WITH starts AS (
    SELECT *, edition - 1 IS DISTINCT FROM lag(edition) OVER (
        PARTITION BY chart_name, song_title, artist ORDER BY edition
    ) AS starts_run
    FROM $song_editions
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (
        PARTITION BY chart_name, song_title, artist ORDER BY edition
    )::INT AS run_no
    FROM starts
)
SELECT chart_name, song_title, artist, run_no, min(chart_date) AS first_date,
       max(chart_date) AS last_date, count(*) AS n_weeks,
       first(position ORDER BY edition) AS entry_position,
       last(position ORDER BY edition) AS exit_position, min(position) AS peak_position,
       first(chart_date ORDER BY position, edition) AS peak_date, bool_or(is_last) AS ongoing
FROM runs
GROUP BY ALL
