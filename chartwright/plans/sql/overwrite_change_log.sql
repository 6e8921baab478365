WITH sent AS (
    SELECT chart_name, chart_date, song_title, artist, min(position) AS new_position
    FROM $stream_upsert_snapshots SEMI JOIN charts USING (chart_name, chart_date)
    GROUP BY ALL
), held AS (
    SELECT chart_name, chart_date, song_title, artist, min(position) AS old_position
    FROM $store_to_history SEMI JOIN sent USING (chart_name, chart_date)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved'
END AS change_kind
FROM held FULL JOIN sent USING (chart_name, chart_date, song_title, artist)
WHERE old_position IS DISTINCT FROM new_position
