-- Price rows whose price is a number greater than zero (NaN excluded).
SELECT DISTINCT ON (poll_id, seq) poll_id, seq, stationcode, fueltype, price, lastupdated
FROM price_records
WHERE price > 0 AND NOT isnan(price)
