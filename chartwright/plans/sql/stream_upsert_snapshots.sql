WITH latest AS (
    SELECT * FROM $valid_messages
    QUALIFY row_number() OVER (
        PARTITION BY chart_name, chart_date ORDER BY sent_at DESC, message_id DESC
    ) = 1
)
SELECT chart_name, chart_date, message_id, unnest(entries, recursive := true) FROM latest
