SELECT song_title, count(*) AS n_rows,
       replace(replace(song_title, 'RE-' || chr(10) || 'ENTRY', ''), 'NEW', '') AS legacy_title,
       if(
           regexp_matches(song_title, '^NEW${space}*[A-Z][A-Z]'),
           song_title,
           regexp_replace(song_title, '^(RE-\nENTRY|NEW)${space}*', '')
       ) AS clean_title,
       legacy_title <> clean_title AS differs
FROM chart_history
WHERE song_title IS NOT NULL
GROUP BY song_title
