WITH spans (chart, mode, first_day, last_day) AS (
    SELECT chart_name, 'missing', first_missing, last_missing FROM $store_gaps
    UNION ALL
    SELECT chart_name, 'all', chart_date, chart_date FROM $incomplete_stored_weeks
    WHERE dayofweek(chart_date) = 6
)
SELECT row_number() OVER (ORDER BY chart, first_day) AS request_id, chart, mode,
       first_day::VARCHAR AS start_date, last_day::VARCHAR AS end_date, NULL::VARCHAR AS single_date
FROM spans
