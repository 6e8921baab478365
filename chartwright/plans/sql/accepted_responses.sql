SELECT run_id, chart_name, chart_date, accepted, attempt, status, length(html) AS html_chars
FROM $chosen_responses
