-- Prices as intervals from one landing to the next, cut at the borders of days.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records),
     usable AS (
       SELECT * FROM fuel_polls
       WHERE http_status = 200 AND body_error IS NULL AND landed_at IS NOT NULL
         AND poll_id IN (SELECT poll_id FROM p) AND poll_id IN (SELECT poll_id FROM s)),
     r AS (
       SELECT u.feed, u.batch_id, u.mode, u.landed_at, p.poll_id, p.seq, s.seq AS station_seq, s.brandid, s.stationid,
              s.brand, s.code, s.name, s.address, s.location.latitude AS latitude, s.location.longitude AS longitude,
              s.isAdBlueAvailable, p.stationcode, p.fueltype, p.price, p.lastupdated
       FROM p JOIN usable u ON p.poll_id = u.poll_id
       JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code),
     complete AS (
       SELECT * FROM r
       WHERE brandid IS NOT NULL AND stationid IS NOT NULL AND brand IS NOT NULL AND code IS NOT NULL
         AND name IS NOT NULL AND address IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
         AND longitude IS NOT NULL AND NOT isnan(longitude) AND isAdBlueAvailable IS NOT NULL
         AND stationcode IS NOT NULL AND fueltype IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
         AND lastupdated IS NOT NULL),
     deduped AS (
       SELECT * FROM complete
       QUALIFY row_number() OVER (PARTITION BY poll_id, brand, stationid, address, fueltype, lastupdated
                                  ORDER BY seq, station_seq) = 1),
     cleaned AS (SELECT * FROM deduped WHERE price > 0),
     single AS (
       SELECT stationcode, fueltype, landed_at, price FROM cleaned
       QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, landed_at ORDER BY poll_id DESC, seq DESC, station_seq DESC) = 1),
     held AS (
       SELECT stationcode, fueltype, price, landed_at::TIMESTAMP AS since,
              coalesce(lead(landed_at::TIMESTAMP) OVER (PARTITION BY stationcode, fueltype ORDER BY landed_at),
                       (SELECT max(landed_at)::DATE + 1 FROM single)::TIMESTAMP) AS until
       FROM single),
     cut AS (
       SELECT stationcode, fueltype, price, day, greatest(since, day) AS since, least(until, day + INTERVAL 1 DAY) AS until
       FROM (SELECT *, unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)) AS day FROM held)
       WHERE day < until)
SELECT day::DATE AS day, stationcode, fueltype, arg_min(price, since) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, since) AS close_price,
       sum(price * (epoch_us(until) - epoch_us(since))) / sum(epoch_us(until) - epoch_us(since)) AS mean_price
FROM cut GROUP BY ALL
