WITH everything AS (
    SELECT * EXCLUDE (entry_id), false AS added FROM $store_to_history
    UNION ALL
    SELECT *, true FROM $stream_ingest_pages ANTI JOIN charts USING (chart_name, chart_date)
), kept AS (
    SELECT * FROM everything JOIN chart_catalog USING (chart_name)
    WHERE position BETWEEN 1 AND chart_length
    QUALIFY row_number() OVER (
        PARTITION BY chart_name, chart_date, position ORDER BY song_title, artist
    ) = 1
)
SELECT chart_name, song_title, artist, min(chart_date) AS debut, count(*) AS n_entries,
       count(*) FILTER (added) AS n_added, sum(1 / position) AS position_score,
       sum((chart_length + 1 - position) / chart_length) AS longevity_score,
       sum(ln(chart_length + 1) - ln(position + 1)) AS overall_score
FROM kept
GROUP BY ALL
