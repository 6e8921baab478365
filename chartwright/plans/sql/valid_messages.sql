-- Each feed message that can be stored, once.
SELECT DISTINCT * FROM snapshot_feed
WHERE chart_name IS NOT NULL AND chart_date IS NOT NULL AND len(entries) > 0
  AND len(list_filter(
      entries, lambda e: e.position IS NULL OR e.song_title IS NULL OR e.artist IS NULL
  )) = 0
