-- The response behind each archived HTML file, as the only attempt for its week.
SELECT * REPLACE (1 AS attempt) FROM (
    FROM raw_pages SEMI JOIN chart_catalog USING (chart_name)
    WHERE status = 200 AND html <> ''
    QUALIFY row_number()
        OVER (PARTITION BY chart_name, chart_date ORDER BY run_id DESC, attempt DESC) = 1
)
