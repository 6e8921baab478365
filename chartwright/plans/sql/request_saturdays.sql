-- Every Saturday in each valid request's dates, and whether it is stored.
WITH spans AS (
    SELECT *, if(mode = 'single', single_on, start_on) AS first_day,
           if(mode = 'single', single_on, end_on) AS last_day
    FROM $checked_requests WHERE error IS NULL
), saturdays AS (
    SELECT *, unnest(generate_series(
        first_day - ((dayofweek(first_day) + 1) % 7)::INT, last_day, INTERVAL 7 DAY
    ))::DATE AS chart_date
    FROM spans
)
SELECT saturdays.*, chart_id IS NOT NULL AS is_stored
FROM saturdays LEFT JOIN charts USING (chart_name, chart_date)
