-- The store after the feed's overwrites and then the removals, with the stored weeks that went.
-- The ids of written weeks are free, and null here.
WITH fresh AS $stream_upsert_snapshots, merged AS (
    SELECT NULL::BIGINT AS chart_id, NULL::BIGINT AS entry_id, chart_name, chart_date, position,
           song_title, artist, if(charts.chart_id IS NULL, 'added', 'reloaded') AS change_kind
    FROM fresh LEFT JOIN charts USING (chart_name, chart_date)
    UNION ALL
    SELECT chart_id, entry_id, chart_name, chart_date, position, song_title, artist, 'kept'
    FROM charts ANTI JOIN fresh USING (chart_name, chart_date) LEFT JOIN entries USING (chart_id)
)
SELECT * FROM merged ANTI JOIN week_removals USING (chart_name, chart_date)
UNION ALL
SELECT chart_id, NULL, chart_name, chart_date, NULL, NULL, NULL, 'deleted'
FROM charts SEMI JOIN week_removals USING (chart_name, chart_date)
