SELECT chart_name, song_title, artist, debut, calendar_decade, overall_score,
       rank() OVER (PARTITION BY chart_name
           ORDER BY round(overall_score, 6) DESC)::INT AS all_time_rank,
       rank() OVER (
           PARTITION BY chart_name, calendar_decade ORDER BY round(overall_score, 6) DESC
       )::INT AS decade_rank
FROM $song_table
QUALIFY decade_rank <= 100
