SELECT chart_name, chart_date, count(entry_id) AS n_entries, false AS added
FROM charts LEFT JOIN entries USING (chart_id)
GROUP BY chart_name, chart_date
UNION ALL
SELECT chart_name, chart_date, count(*), true
FROM $stream_ingest_pages ANTI JOIN charts USING (chart_name, chart_date)
GROUP BY chart_name, chart_date
