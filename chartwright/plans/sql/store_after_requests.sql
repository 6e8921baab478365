-- The store's entries after all load requests. The ids of loaded weeks are free, and null here.
WITH wanted AS (
    SELECT chart_name, chart_date, bool_or(mode = 'all') AS latest
    FROM $wanted_weeks WHERE NOT refused GROUP BY ALL
), fresh AS (
    SELECT chart_name, chart_date, position, song_title, artist
    FROM $page_entries JOIN wanted USING (chart_name, chart_date)
    WINDOW same_week AS (PARTITION BY chart_name, chart_date)
    QUALIFY run_id = if(latest, max(run_id) OVER same_week, min(run_id) OVER same_week)
)
SELECT NULL::BIGINT AS chart_id, NULL::BIGINT AS entry_id, *, true AS loaded FROM fresh
UNION ALL
SELECT chart_id, entry_id, chart_name, chart_date, position, song_title, artist, false
FROM charts ANTI JOIN fresh USING (chart_name, chart_date) JOIN entries USING (chart_id)
