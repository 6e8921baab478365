SELECT chart_name, chart_date, length(html) AS n_chars, sha256(html) AS sha256
FROM raw_pages SEMI JOIN $wanted_weeks USING (chart_name, chart_date)
WHERE status = 200 AND html <> ''
QUALIFY row_number()
    OVER (PARTITION BY chart_name, chart_date ORDER BY run_id DESC, attempt DESC) = 1
