SELECT request_id, chart_name, count(*) AS expected_weeks,
       count(*) FILTER (is_stored) AS stored_weeks,
       (any_value(last_day - first_day) // 7 + 1)::BIGINT AS estimated_weeks,
       avg(is_stored::INT) AS coverage
FROM $request_saturdays
GROUP BY request_id, chart_name
