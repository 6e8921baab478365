WITH dates AS (
    SELECT chart_name, chart_date,
           chart_date - ((dayofweek(chart_date) + 1) % 7)::INT AS week_down,
           chart_date + (6 - dayofweek(chart_date))::INT AS week_up, count(*) AS n_rows
    FROM chart_history
    WHERE chart_name IS NOT NULL AND chart_date IS NOT NULL
    GROUP BY chart_name, chart_date
)
SELECT *, count(*) OVER (PARTITION BY chart_name, week_down) > 1 AS collides FROM dates
