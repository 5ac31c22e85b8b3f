-- The last-arrived station row per code among readable polls.
WITH s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records)
SELECT s.code, s.brandid, s.stationid, s.brand, s.name, s.address, s.location.latitude AS latitude,
       s.location.longitude AS longitude, s.isAdBlueAvailable, s.poll_id, s.seq
FROM s JOIN fuel_polls f ON s.poll_id = f.poll_id
WHERE f.http_status = 200 AND f.body_error IS NULL
QUALIFY row_number() OVER (PARTITION BY s.code ORDER BY f.landed_at DESC NULLS LAST, s.poll_id DESC, s.seq DESC) = 1
