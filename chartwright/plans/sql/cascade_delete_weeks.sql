SELECT chart_id, chart_name, chart_date, count(entry_id) AS n_entries
FROM charts
ANTI JOIN week_removals USING (chart_name, chart_date)
LEFT JOIN entries USING (chart_id)
GROUP BY ALL
