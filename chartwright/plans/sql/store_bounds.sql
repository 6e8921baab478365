SELECT chart_name, min(chart_date) AS oldest, max(chart_date) AS newest,
       count(chart_id) AS stored_weeks
FROM chart_catalog LEFT JOIN charts USING (chart_name)
GROUP BY chart_name
