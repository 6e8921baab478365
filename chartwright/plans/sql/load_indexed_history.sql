SELECT row_number() OVER (
    ORDER BY chart_date NULLS FIRST, chart_name NULLS FIRST, position NULLS FIRST,
             song_title NULLS FIRST, artist NULLS FIRST
) - 1 AS row_id, *
FROM chart_history
