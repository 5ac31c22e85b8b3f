-- Left-joined records with no missing value in any column (NaN counts as missing).
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records),
     r AS (
       SELECT p.poll_id, p.seq, s.seq AS station_seq, s.brandid, s.stationid, s.brand, s.code, s.name, s.address,
              s.location.latitude AS latitude, s.location.longitude AS longitude, s.isAdBlueAvailable,
              p.stationcode, p.fueltype, p.price, p.lastupdated
       FROM p LEFT JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code)
SELECT poll_id, seq, station_seq, code, stationcode, fueltype, price, lastupdated, brand, stationid, address
FROM r
WHERE brandid IS NOT NULL AND stationid IS NOT NULL AND brand IS NOT NULL AND code IS NOT NULL
  AND name IS NOT NULL AND address IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND isAdBlueAvailable IS NOT NULL
  AND stationcode IS NOT NULL AND fueltype IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND lastupdated IS NOT NULL
