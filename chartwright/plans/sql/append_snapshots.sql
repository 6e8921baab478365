WITH judged AS (
    SELECT feed.*, CASE
        WHEN message_id NOT IN (SELECT message_id FROM $valid_messages) THEN 'invalid'
        WHEN chart_id IS NOT NULL THEN 'already_stored'
        WHEN message_id NOT IN (SELECT message_id FROM $first_messages) THEN 'duplicate_week'
        ELSE 'appended'
    END AS outcome
    FROM (SELECT DISTINCT * FROM snapshot_feed) feed LEFT JOIN charts USING (chart_name, chart_date)
)
SELECT message_id, chart_name, chart_date, outcome,
       if(outcome = 'appended', len(entries), 0) AS n_entries
FROM judged
