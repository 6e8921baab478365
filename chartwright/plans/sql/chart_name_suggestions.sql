WITH unknown AS (
    SELECT lower(chart) AS typed_name, count(*) AS n_requests
    FROM load_requests
    ANTI JOIN (SELECT unnest(list_append(aliases, chart_name)) AS spelling FROM chart_catalog)
        ON spelling = lower(chart)
    WHERE chart IS NOT NULL
    GROUP BY 1
)
SELECT typed_name, n_requests, coalesce((
    SELECT list(chart_name ORDER BY chart_no) FROM chart_catalog
        WHERE contains(chart_name, typed_name)
), []) AS suggestions
FROM unknown
