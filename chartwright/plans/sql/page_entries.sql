SELECT run_id, chart_name, chart_date, slot, position,
       replace(replace(title_text, 'RE-' || chr(10) || 'ENTRY', ''), 'NEW', '') AS song_title,
       $legacy_credit AS artist
FROM (SELECT *, artist_text AS credit FROM $kept_slots)
WINDOW page AS (PARTITION BY run_id, chart_name, chart_date)
QUALIFY bool_or(stops) OVER page AND bool_and(position IS NOT NULL) OVER page
