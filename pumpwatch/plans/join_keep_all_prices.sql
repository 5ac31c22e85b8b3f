-- Every poll's prices left-joined to that poll's stations; unmatched prices keep null station fields.
WITH p AS (SELECT DISTINCT ON (poll_id, seq) * FROM price_records),
     s AS (SELECT DISTINCT ON (poll_id, seq) * FROM station_records)
SELECT p.poll_id, p.seq, s.seq AS station_seq, s.brandid, s.stationid, s.brand, s.code, s.name, s.address,
       s.location.latitude AS latitude, s.location.longitude AS longitude, s.isAdBlueAvailable,
       p.stationcode, p.fueltype, p.price, p.lastupdated
FROM p LEFT JOIN s ON p.poll_id = s.poll_id AND p.stationcode = s.code
