-- Per delta poll, keys seen earlier in the feed whose price or time differs from the latest earlier value.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     usable AS (
       SELECT * FROM fuel_polls
       WHERE http_status = 200 AND body_error IS NULL
         AND poll_id IN (SELECT poll_id FROM price_records) AND poll_id IN (SELECT poll_id FROM station_records)),
     r AS (
       SELECT u.feed, u.batch_id, u.mode, p.stationcode, p.fueltype,
              CASE WHEN isnan(p.price) THEN NULL ELSE p.price END AS price, p.lastupdated
       FROM p JOIN usable u ON p.poll_id = u.poll_id
       WHERE p.stationcode IS NOT NULL AND p.fueltype IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY p.poll_id, p.stationcode, p.fueltype ORDER BY p.seq DESC) = 1),
     h AS (
       SELECT *, lag(batch_id) OVER w AS prev_batch, lag(price) OVER w AS old_price,
              lag(lastupdated) OVER w AS old_lastupdated
       FROM r WINDOW w AS (PARTITION BY feed, stationcode, fueltype ORDER BY batch_id))
SELECT feed, batch_id, stationcode, fueltype, old_price, old_lastupdated, price, lastupdated
FROM h
WHERE mode = 'new' AND prev_batch IS NOT NULL
  AND (price IS NULL OR old_price IS NULL OR price <> old_price
       OR lastupdated IS NULL OR old_lastupdated IS NULL OR lastupdated <> old_lastupdated)
