-- Per readable poll: stations and prices received, inner-joined records and records surviving cleaning.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records),
     r AS (
       SELECT p.poll_id, p.seq, s.seq AS station_seq, s.brandid, s.stationid, s.brand, s.code, s.name, s.address,
              s.location.latitude AS latitude, s.location.longitude AS longitude, s.isAdBlueAvailable,
              p.stationcode, p.fueltype, p.price, p.lastupdated
       FROM p JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code),
     complete AS (
       SELECT * FROM r
       WHERE brandid IS NOT NULL AND stationid IS NOT NULL AND brand IS NOT NULL AND code IS NOT NULL
         AND name IS NOT NULL AND address IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
         AND longitude IS NOT NULL AND NOT isnan(longitude) AND isAdBlueAvailable IS NOT NULL
         AND stationcode IS NOT NULL AND fueltype IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
         AND lastupdated IS NOT NULL),
     cleaned AS (
       SELECT * FROM complete
       QUALIFY row_number() OVER (PARTITION BY poll_id, brand, stationid, address, fueltype, lastupdated
                                  ORDER BY seq, station_seq) = 1)
SELECT f.poll_id, f.feed, f.batch_id,
       (SELECT count(*) FROM s WHERE s.poll_id = f.poll_id) AS stations,
       (SELECT count(*) FROM p WHERE p.poll_id = f.poll_id) AS prices,
       (SELECT count(*) FROM r WHERE r.poll_id = f.poll_id) AS joined,
       (SELECT count(*) FROM cleaned c WHERE c.poll_id = f.poll_id AND c.price > 0) AS clean
FROM fuel_polls f
WHERE f.http_status = 200 AND f.body_error IS NULL
