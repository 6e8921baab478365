SELECT chart_name, chart_date, position, song_title, artists FROM $scored_history
