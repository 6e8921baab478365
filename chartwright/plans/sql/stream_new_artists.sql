WITH sent AS (
    SELECT unnest($credit_names) AS artist_name, chart_date, position, chart_name, song_title
    FROM (SELECT chart_name, chart_date, unnest(entries, recursive := true) FROM $valid_messages)
)
SELECT * FROM sent
ANTI JOIN (SELECT unnest($credit_names) AS artist_name FROM entries) USING (artist_name)
WHERE artist_name <> ''
QUALIFY row_number() OVER (
    PARTITION BY artist_name ORDER BY chart_date, position, chart_name, song_title
) = 1
