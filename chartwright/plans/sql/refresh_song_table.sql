SELECT chart_name, song_title, artist, min(chart_date) AS debut, max(chart_date) AS last_date,
       count(*) AS n_entries, sum(longevity_score) AS longevity_score,
       CASE
           WHEN debut >= DATE '2025-07-01' THEN 'inserted'
           WHEN last_date < DATE '2025-07-01' THEN 'unchanged'
           ELSE 'updated'
       END AS merge_action
FROM $scored_history
GROUP BY chart_name, song_title, artist
