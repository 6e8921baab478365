-- The weeks that each valid request's mode wants, and whether the request is refused.
SELECT request_id, mode, chart_name, chart_date, is_stored,
       mode IN ('range', 'single') AND bool_or(is_stored) OVER (PARTITION BY request_id) AS refused
FROM $request_saturdays
WHERE CASE mode
    WHEN 'missing' THEN NOT is_stored
    WHEN 'new' THEN chart_date > newest
    WHEN 'older' THEN chart_date < oldest
    ELSE true
END
