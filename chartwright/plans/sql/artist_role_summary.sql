WITH songs AS (
    SELECT song_title, artist, min(chart_date) AS debut
    FROM chart_history WHERE chart_date IS NOT NULL AND song_title IS NOT NULL GROUP BY ALL
), roles AS (
    SELECT debut, main, unnest(list_distinct(list_concat(main, featuring))) AS artist_name
    FROM songs JOIN $credit_roles USING (artist)
)
SELECT artist_name, count(*) FILTER (artist_name IN main) AS lead_songs,
       count(*) FILTER (artist_name NOT IN main) AS guest_songs,
       min(debut) FILTER (artist_name IN main) AS first_lead_date,
       min(debut) FILTER (artist_name NOT IN main) AS first_guest_date,
       coalesce(first_guest_date < first_lead_date, false) AS guest_first
FROM roles
WHERE artist_name <> ''
GROUP BY artist_name
