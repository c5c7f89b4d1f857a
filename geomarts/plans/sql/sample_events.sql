SELECT event, date, lat, lon, event_type FROM geo_events
WHERE event.message_id IS NOT NULL
  AND CAST(('0x' || substr(md5(CAST(event.message_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.05 * 4294967296
