-- The full updated record (station fields included) of each delta poll's changed keys.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records),
     usable AS (
       SELECT * FROM fuel_polls
       WHERE http_status = 200 AND body_error IS NULL
         AND poll_id IN (SELECT poll_id FROM p) AND poll_id IN (SELECT poll_id FROM s)),
     r AS (
       SELECT u.feed, u.batch_id, u.mode, p.stationcode, p.fueltype, s.brandid, s.stationid, s.brand, s.code, s.name,
              s.address, s.location.latitude AS latitude, s.location.longitude AS longitude, s.isAdBlueAvailable,
              CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, p.lastupdated
       FROM p JOIN usable u ON p.poll_id = u.poll_id
       LEFT JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code
       WHERE p.stationcode IS NOT NULL AND p.fueltype IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY p.poll_id, p.stationcode, p.fueltype
                                  ORDER BY p.seq DESC, s.seq DESC NULLS LAST) = 1),
     h AS (
       SELECT *, lag(batch_id) OVER w AS prev_batch, lag(price) OVER w AS old_price,
              lag(lastupdated) OVER w AS old_lastupdated
       FROM r WINDOW w AS (PARTITION BY feed, stationcode, fueltype ORDER BY batch_id))
SELECT feed, batch_id, stationcode, fueltype, brandid, stationid, brand, code, name, address, latitude, longitude,
       isAdBlueAvailable, price, lastupdated
FROM h
WHERE mode = 'new' AND prev_batch IS NOT NULL
  AND (price IS NULL OR old_price IS NULL OR price <> old_price
       OR lastupdated IS NULL OR old_lastupdated IS NULL OR lastupdated <> old_lastupdated)
