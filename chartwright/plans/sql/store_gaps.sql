WITH days AS (
    SELECT chart_name,
           unnest(generate_series(min(chart_date), max(chart_date), INTERVAL 1 DAY))::DATE
               AS chart_date
    FROM charts GROUP BY chart_name
), missing AS (
    SELECT *, chart_date - 7 * row_number()
        OVER (PARTITION BY chart_name ORDER BY chart_date)::INT AS gap
    FROM days ANTI JOIN charts USING (chart_name, chart_date)
    WHERE dayofweek(chart_date) = 6
)
SELECT chart_name, min(chart_date) AS first_missing, max(chart_date) AS last_missing,
       count(*) AS n_weeks
FROM missing
GROUP BY chart_name, gap
