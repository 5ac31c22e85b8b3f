WITH listed AS (
  SELECT s.code, s.poll_id, p.landed_at, s.brand, s.name, s.address
  FROM station_records s JOIN fuel_polls p ON p.poll_id = s.poll_id AND p.http_status = 200 AND p.body_error IS NULL
  WHERE s.code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.poll_id, s.code ORDER BY s.seq DESC) = 1
), known AS (
  SELECT code, poll_id, landed_at, row_number() OVER w AS place,
    last_value(brand IGNORE NULLS) OVER w AS brand,
    last_value(name IGNORE NULLS) OVER w AS name,
    last_value(address IGNORE NULLS) OVER w AS address
  FROM listed
  WINDOW w AS (PARTITION BY code ORDER BY landed_at NULLS FIRST, poll_id ROWS UNBOUNDED PRECEDING)
), marked AS (
  SELECT *, place = 1 OR brand IS DISTINCT FROM lag(brand) OVER w OR name IS DISTINCT FROM lag(name) OVER w
    OR address IS DISTINCT FROM lag(address) OVER w AS starts
  FROM known WINDOW w AS (PARTITION BY code ORDER BY place)
), runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY code ORDER BY place) AS run_no FROM marked)
SELECT code, run_no::BIGINT AS run_no, any_value(brand) AS brand, any_value(name) AS name, any_value(address) AS address,
  arg_min(poll_id, place) AS first_poll_id, arg_max(poll_id, place) AS last_poll_id,
  max(landed_at) FILTER (starts) AS starts_at, count(*) AS n_polls
FROM runs GROUP BY code, run_no
