-- Every price row's price as a double, NaN as null.
SELECT DISTINCT ON (poll_id, seq) poll_id, seq,
       CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DOUBLE) END AS price_value
FROM price_records
