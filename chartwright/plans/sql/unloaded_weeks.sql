SELECT chart_name, chart_date, coalesce(arg_max(outcome, run_id), 'no_page') AS reason
FROM (SELECT DISTINCT chart_name, chart_date FROM $wanted_weeks WHERE NOT refused)
LEFT JOIN $page_status USING (chart_name, chart_date)
GROUP BY chart_name, chart_date
HAVING count(*) FILTER (outcome = 'complete') = 0
