SELECT request_id, error, error IS NULL AND mode <> 'single' AND start_on = end_on AS warning
FROM $checked_requests
