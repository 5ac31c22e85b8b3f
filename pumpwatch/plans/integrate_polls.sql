-- Left-joined records of every usable poll, with the poll's feed and batch_id.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records),
     usable AS (
       SELECT * FROM fuel_polls
       WHERE http_status = 200 AND body_error IS NULL
         AND poll_id IN (SELECT poll_id FROM p) AND poll_id IN (SELECT poll_id FROM s))
SELECT u.feed, u.batch_id, p.poll_id, p.seq, s.seq AS station_seq, s.brandid, s.stationid, s.brand, s.code,
       s.name, s.address, s.location.latitude AS latitude, s.location.longitude AS longitude, s.isAdBlueAvailable,
       p.stationcode, p.fueltype, p.price, p.lastupdated
FROM p JOIN usable u ON p.poll_id = u.poll_id
LEFT JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code
