-- Each resolved request with its chart's stored bounds and its error.
SELECT *, CASE
    WHEN chart_name IS NULL THEN 'unknown_chart'
    WHEN mode NOT IN ('range', 'all', 'single', 'missing', 'new', 'older') THEN 'bad_mode'
    WHEN start_on IS NULL OR end_on IS NULL OR (mode = 'single' AND single_on IS NULL)
        THEN 'bad_date'
    WHEN mode = 'single' THEN NULL
    WHEN start_on > end_on THEN 'reversed_range'
    WHEN mode IN ('new', 'older') AND stored_weeks = 0 THEN 'empty_store'
    WHEN mode = 'new' AND end_on <= newest THEN 'nothing_newer'
    WHEN mode = 'older' AND start_on >= oldest THEN 'nothing_older'
END AS error
FROM $request_resolution LEFT JOIN $store_bounds USING (chart_name)
