-- Each feed's newest usable full poll.
WITH usable AS (
  SELECT * FROM fuel_polls
  WHERE http_status = 200 AND body_error IS NULL
    AND poll_id IN (SELECT poll_id FROM price_records)
    AND poll_id IN (SELECT poll_id FROM station_records)
)
SELECT poll_id, feed, batch_id, mode, landed_at
FROM usable
WHERE mode = 'full'
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY feed)
