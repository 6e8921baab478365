SELECT chart_name, chart_date, unnest(entries, recursive := true)
FROM $first_messages ANTI JOIN charts USING (chart_name, chart_date)
