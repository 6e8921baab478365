-- The deduplicated history with each row's three scores and names.
SELECT chart_name, chart_date, position, song_title, artist, chart_length,
       1 / position AS position_score,
       (chart_length + 1 - position) / chart_length AS longevity_score,
       ln(chart_length + 1) - ln(position + 1) AS overall_score,
       $credit_names AS artists
FROM $history_dedup JOIN chart_catalog USING (chart_name)
