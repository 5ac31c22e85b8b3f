-- Price rows with both key parts present.
SELECT DISTINCT ON (poll_id, seq) poll_id, seq, stationcode, fueltype, price, lastupdated
FROM price_records
WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL
