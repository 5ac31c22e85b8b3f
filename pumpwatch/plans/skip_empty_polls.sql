-- Readable polls with at least one station row and one price row.
SELECT poll_id, feed, batch_id, mode
FROM fuel_polls
WHERE http_status = 200 AND body_error IS NULL
  AND poll_id IN (SELECT poll_id FROM price_records)
  AND poll_id IN (SELECT poll_id FROM station_records)
