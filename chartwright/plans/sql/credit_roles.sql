WITH tiers AS (
    SELECT artist, unnest(tiers) AS members, generate_subscripts(tiers, 1) AS written
    FROM (SELECT artist, $credit_tiers AS tiers FROM $credit_split)
), ordered AS (
    SELECT artist, written,
           row_number()
               OVER (PARTITION BY artist ORDER BY array_to_string(members, '!-!')) AS keyed,
           [regexp_replace(name, '^${space}+|${space}+\z', '', 'g') FOR name IN members] AS names
    FROM tiers
)
SELECT artist, first(names) FILTER (written = 1) AS main,
       flatten(list(names ORDER BY written) FILTER (written > 1)) AS featuring,
       first(names) FILTER (keyed = 1) AS sorted_main,
       first(names) FILTER (keyed = 2) AS sorted_featuring
FROM ordered
GROUP BY artist
