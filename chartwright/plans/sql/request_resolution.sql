WITH spellings AS (
    SELECT unnest(list_append(aliases, chart_name)) AS spelling, * FROM chart_catalog
), first_spellings AS (
    SELECT * FROM spellings QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY chart_no) = 1
), texts AS (
    SELECT DISTINCT unnest([start_date, end_date, single_date, 'OLDEST', 'TODAY']) AS text
    FROM load_requests
), parsed AS (
    SELECT text, CASE
        WHEN text = 'OLDEST' THEN DATE '1958-08-02'
        WHEN text = 'TODAY' THEN DATE '2026-01-07'
        WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(text AS DATE)
    END AS day
    FROM texts
), days AS (
    SELECT * FROM parsed WHERE day BETWEEN DATE '1958-08-02' AND DATE '2026-01-07'
)
SELECT request_id, chart_name, chart_length, coalesce(mode, 'range') AS mode,
       s.day AS start_on, e.day AS end_on, o.day AS single_on
FROM load_requests
LEFT JOIN first_spellings ON spelling = lower(chart)
LEFT JOIN days s ON s.text = coalesce(start_date, 'OLDEST')
LEFT JOIN days e ON e.text = coalesce(end_date, 'TODAY')
LEFT JOIN days o ON o.text = single_date
