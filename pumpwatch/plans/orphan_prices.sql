-- Price rows of readable polls whose station code has no station in the same poll.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records)
SELECT f.feed, p.poll_id, p.seq, p.stationcode, p.fueltype
FROM p JOIN fuel_polls f ON p.poll_id = f.poll_id
WHERE f.http_status = 200 AND f.body_error IS NULL AND p.stationcode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM station_records s WHERE s.poll_id = p.poll_id AND s.code = p.stationcode)
