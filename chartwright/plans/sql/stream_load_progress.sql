WITH windows AS (
    SELECT run_id, to_timestamp(floor(epoch(fetched_at) / 15) * 15) AS window_start,
           count(*) AS n_responses, count(*) FILTER (status < 400) AS n_ok
    FROM (SELECT DISTINCT * EXCLUDE (html) FROM raw_pages)
    GROUP BY ALL
)
SELECT *, n_responses - n_ok AS n_failed,
       sum(n_ok) OVER (PARTITION BY run_id ORDER BY window_start)::BIGINT AS ok_so_far
FROM windows
