SELECT credit AS artist, n_rows, $legacy_credit AS legacy_artist,
       regexp_replace(credit, '([^' || '${space}'[2:] || ')And(${space})', '\1 And\2', 'g')
           AS clean_artist,
       legacy_artist <> clean_artist AS differs
FROM (SELECT artist AS credit, count(*) AS n_rows FROM chart_history GROUP BY artist)
WHERE credit IS NOT NULL
