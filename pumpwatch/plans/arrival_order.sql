-- Each feed's last-arrived row per key, ranked by arrival.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     kept AS (
       SELECT f.feed, p.stationcode, p.fueltype, f.batch_id, p.seq, p.price
       FROM p JOIN fuel_polls f ON p.poll_id = f.poll_id
       WHERE f.http_status = 200 AND f.body_error IS NULL
       QUALIFY row_number() OVER (PARTITION BY f.feed, p.stationcode, p.fueltype ORDER BY f.batch_id DESC, p.seq DESC) = 1)
SELECT feed, stationcode, fueltype, row_number() OVER (PARTITION BY feed ORDER BY batch_id, seq) AS rank,
       batch_id, seq, price
FROM kept
