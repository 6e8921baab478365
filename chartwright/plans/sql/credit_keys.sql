WITH texts AS (
    SELECT artist, false AS with_band, normalized FROM $credit_split
    UNION ALL
    SELECT artist, true,
        regexp_replace(normalized, '(?i)&${space}(the|his|her|original|co\.)', 'and \1')
    FROM $credit_split
), keyed AS (
    SELECT *, array_to_string(
        list_sort([array_to_string(members, '!-!') FOR members IN $credit_tiers]), '!~!'
    ) AS text
    FROM texts
)
SELECT artist, min(text) FILTER (NOT with_band) AS credit_key,
    min(text) FILTER (with_band) AS band_key
FROM keyed
GROUP BY artist
