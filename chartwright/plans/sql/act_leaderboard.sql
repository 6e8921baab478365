WITH billed AS (
    SELECT DISTINCT chart_name, chart_date, position, song_title, artists, overall_score,
           first_name, act_name
    FROM (SELECT *, unnest(artists) AS name FROM $scored_history)
    JOIN (SELECT *, unnest(name_parts) AS name FROM $act_table) USING (chart_name, name)
), shares AS (
    SELECT *, overall_score / count(*) OVER (PARTITION BY chart_name, chart_date, position) AS share
    FROM billed
)
SELECT chart_name, first_name, act_name, count(DISTINCT (song_title, artists)) AS n_songs,
       count(*) AS n_entries, sum(share) AS points,
       rank() OVER (PARTITION BY chart_name ORDER BY round(sum(share), 6) DESC)::INT AS act_rank
FROM shares
GROUP BY chart_name, first_name, act_name
