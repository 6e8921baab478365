SELECT request_id, chart_name, chart_date,
       row_number() OVER (PARTITION BY request_id ORDER BY chart_date)::INT AS seq,
       'https://charts.example/' || chart_name || '/' || strftime(chart_date, '%Y-%m-%d') || '/'
           AS url
FROM $wanted_weeks
