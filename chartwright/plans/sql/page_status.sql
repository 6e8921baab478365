SELECT run_id, chart_name, chart_date, CASE
    WHEN chart_name NOT IN (SELECT chart_name FROM chart_catalog) THEN 'unknown_chart'
    WHEN NOT accepted THEN 'http_error'
    WHEN count(slot) > count(position) THEN 'bad_position'
    WHEN bool_or(stops) THEN 'complete'
    ELSE 'shell'
END AS outcome, if(accepted AND count(slot) = count(position) AND bool_or(stops), count(slot), 0)
    AS n_entries
FROM $accepted_responses LEFT JOIN $kept_slots USING (run_id, chart_name, chart_date)
GROUP BY run_id, chart_name, chart_date, accepted
