WITH held AS (
    SELECT chart_name, chart_date, position, min([song_title, artist]) AS in_store
    FROM $store_to_history GROUP BY ALL
), archived AS (
    SELECT chart_name, chart_date, position, [song_title, artist] AS in_history FROM $history_dedup
)
SELECT chart_name, chart_date,
       count(*) FILTER (in_store = in_history) AS n_equal,
       count(*) FILTER (in_store <> in_history) AS n_different,
       count(*) FILTER (in_history IS NULL) AS n_store_only,
       count(*) FILTER (in_store IS NULL) AS n_history_only,
       CASE count(*)
           WHEN n_history_only THEN 'history_only'
           WHEN n_store_only THEN 'store_only'
           WHEN n_equal THEN 'same'
           ELSE 'differs'
       END AS verdict
FROM held FULL JOIN archived USING (chart_name, chart_date, position)
GROUP BY chart_name, chart_date
