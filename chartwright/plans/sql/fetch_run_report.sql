WITH traffic AS (
    SELECT run_id, chart_name, count(*) AS n_responses, count(*) FILTER (attempt > 1) AS n_retries,
           count(*) FILTER (status = 429) AS n_throttled,
           (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS elapsed_seconds
    FROM (SELECT DISTINCT * EXCLUDE (html) FROM raw_pages)
    GROUP BY ALL
)
SELECT traffic.*, count(outcome) AS n_pages,
       count(*) FILTER (outcome = 'complete') AS n_complete,
       count(*) FILTER (outcome = 'shell') AS n_shell,
       count(*) FILTER (outcome = 'http_error') AS n_http_error,
       coalesce(sum(n_entries), 0)::BIGINT AS n_entries
FROM traffic LEFT JOIN $page_status USING (run_id, chart_name)
GROUP BY ALL
