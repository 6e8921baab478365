-- Each week's valid message with the lowest id.
SELECT * FROM $valid_messages
QUALIFY message_id = min(message_id) OVER (PARTITION BY chart_name, chart_date)
