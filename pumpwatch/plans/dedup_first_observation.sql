-- Within each poll, the first inner-joined record per (brand, stationid, address, fueltype, lastupdated).
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records)
SELECT p.poll_id, p.seq, s.seq AS station_seq, s.brand, s.stationid, s.address, p.stationcode, p.fueltype,
       p.price, p.lastupdated
FROM p JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code
QUALIFY row_number() OVER (PARTITION BY p.poll_id, s.brand, s.stationid, s.address, p.fueltype, p.lastupdated
                           ORDER BY p.seq, s.seq) = 1
