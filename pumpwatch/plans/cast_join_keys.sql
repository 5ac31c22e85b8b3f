-- Distinct non-null station codes of both tables, as exact text.
SELECT DISTINCT 'price' AS side, stationcode AS code FROM price_records WHERE stationcode IS NOT NULL
UNION
SELECT DISTINCT 'station' AS side, code FROM station_records WHERE code IS NOT NULL
