WITH billings AS (
    SELECT song_title, artist, credit_key, count(*) AS n_rows
    FROM chart_history JOIN $credit_keys USING (artist)
    WHERE song_title IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER song AS n_variants,
       first_value(artist) OVER (song ORDER BY n_rows DESC, artist) AS preferred_artist
FROM billings
WINDOW song AS (PARTITION BY song_title, credit_key)
QUALIFY n_variants > 1
