WITH broken (table_name, rule, row_id) AS (
    SELECT 'charts', 'primary_key', chart_id FROM charts GROUP BY chart_id HAVING count(*) > 1
    UNION
    SELECT 'entries', 'primary_key', entry_id FROM entries GROUP BY entry_id HAVING count(*) > 1
    UNION
    SELECT 'snapshot_feed', 'primary_key', message_id FROM snapshot_feed
    GROUP BY message_id HAVING count(*) > 1
    UNION
    SELECT 'charts', 'not_null', chart_id FROM charts
    WHERE chart_id IS NULL OR chart_name IS NULL OR chart_date IS NULL
    UNION
    SELECT 'entries', 'not_null', entry_id FROM entries
    WHERE entry_id IS NULL OR chart_id IS NULL OR position IS NULL
       OR song_title IS NULL OR artist IS NULL
    UNION
    SELECT 'snapshot_feed', 'not_null', message_id FROM snapshot_feed
    WHERE message_id IS NULL OR chart_name IS NULL OR chart_date IS NULL OR sent_at IS NULL
       OR entries IS NULL
       OR len([1 FOR e IN entries
           IF e.position IS NULL OR e.song_title IS NULL OR e.artist IS NULL]) > 0
    UNION
    SELECT 'charts', 'unique_week', a.chart_id
    FROM charts a JOIN charts b USING (chart_name, chart_date) WHERE a.chart_id <> b.chart_id
    UNION
    SELECT 'snapshot_feed', 'unique_week', message_id
    FROM snapshot_feed JOIN charts USING (chart_name, chart_date)
    UNION
    SELECT 'snapshot_feed', 'unique_week', a.message_id
    FROM snapshot_feed a JOIN snapshot_feed b USING (chart_name, chart_date)
    WHERE a.message_id <> b.message_id
    UNION
    SELECT 'entries', 'foreign_key', entry_id FROM entries ANTI JOIN charts USING (chart_id)
)
SELECT * FROM broken
