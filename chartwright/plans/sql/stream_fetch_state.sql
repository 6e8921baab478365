SELECT chart_name, chart_date, count(DISTINCT run_id) AS n_runs, count(*) AS n_responses,
       min(fetched_at) FILTER (status < 400) AS first_ok_at,
       last(status ORDER BY run_id, attempt) AS last_status,
       CASE
           WHEN bool_or(status < 400) THEN 'fetched'
           WHEN last(attempt ORDER BY run_id, attempt) = 5 THEN 'given_up'
           ELSE 'retrying'
       END AS fetch_state
FROM (SELECT DISTINCT * EXCLUDE (html) FROM raw_pages)
WHERE attempt BETWEEN 1 AND 5
GROUP BY chart_name, chart_date
