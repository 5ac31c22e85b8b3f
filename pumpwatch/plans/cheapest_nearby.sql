-- Every pair of current records of one fuel, with the great-circle distance between them.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records),
     usable AS (
       SELECT * FROM fuel_polls
       WHERE http_status = 200 AND body_error IS NULL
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
     current AS (
       SELECT stationcode, fueltype, price, latitude, longitude FROM cleaned
       QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype
                                  ORDER BY landed_at DESC NULLS LAST, poll_id DESC, seq DESC, station_seq DESC) = 1),
     pairs AS (
       SELECT a.stationcode, a.fueltype, a.price, b.stationcode AS cheapest_code, b.price AS cheapest_price,
              2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
       FROM current a JOIN current b USING (fueltype))
SELECT stationcode, fueltype, price, cheapest_code, cheapest_price, distance_km, price - cheapest_price AS saving
FROM pairs WHERE distance_km <= 25
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY cheapest_price, distance_km, cheapest_code) = 1
