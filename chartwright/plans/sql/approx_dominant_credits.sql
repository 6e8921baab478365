SELECT year(chart_date)::INT AS chart_year, artist, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY chart_year)::BIGINT AS year_rows
FROM chart_history
WHERE chart_date IS NOT NULL AND artist IS NOT NULL
GROUP BY chart_year, artist
QUALIFY n_rows * 200 >= year_rows
