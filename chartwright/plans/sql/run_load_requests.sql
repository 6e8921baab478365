WITH fetched AS (
    SELECT chart_name, chart_date, bool_or(outcome = 'complete') AS loaded
    FROM $page_status GROUP BY ALL
), wanted AS (
    SELECT * FROM $wanted_weeks LEFT JOIN fetched USING (chart_name, chart_date)
)
SELECT request_id, coalesce(error, if(bool_or(refused), 'already_stored', 'done')) AS outcome,
       count(chart_date) AS weeks_wanted,
       count(*) FILTER (NOT refused AND loaded) AS weeks_loaded,
       count(*) FILTER (NOT refused AND NOT loaded) AS weeks_failed,
       count(*) FILTER (NOT refused AND loaded IS NULL) AS weeks_absent
FROM $request_validation LEFT JOIN wanted USING (request_id)
GROUP BY request_id, error
