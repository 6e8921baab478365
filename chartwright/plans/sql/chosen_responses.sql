-- The response that counts for each page.
SELECT *, coalesce(status < 400, false) AS accepted
FROM raw_pages
WHERE attempt BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY run_id, chart_name, chart_date
        ORDER BY accepted DESC, if(accepted, attempt, -attempt)
) = 1
