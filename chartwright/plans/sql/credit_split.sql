SELECT artist, count(*) AS n_rows, $normalized_credit AS normalized, $credit_names AS names
FROM chart_history
WHERE artist IS NOT NULL
GROUP BY artist
