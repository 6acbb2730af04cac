-- Per normalised county and ward of history attendances (copies of an ID once): attendances, the county's
-- attendances, and per horizon the ward's and the county's adoption rates (means of non-null labels) and their gap.
WITH p AS (SELECT DISTINCT ID, upper(substr(trim(county), 1, 1)) || lower(substr(trim(county), 2)) AS county, ward,
  adopted_within_07_days AS l07, adopted_within_90_days AS l90, adopted_within_120_days AS l120 FROM prior_attendance),
w AS (SELECT county, ward, count(*) AS n, avg(l07) AS w07, avg(l90) AS w90, avg(l120) AS w120 FROM p GROUP BY county, ward),
c AS (SELECT county, count(*) AS n, avg(l07) AS c07, avg(l90) AS c90, avg(l120) AS c120 FROM p GROUP BY county)
SELECT w.county, w.ward, w.n::BIGINT AS attendances, c.n::BIGINT AS county_attendances,
  w.w07::DOUBLE AS ward_rate_07, c.c07::DOUBLE AS county_rate_07, (w.w07 - c.c07)::DOUBLE AS rate_gap_07,
  w.w90::DOUBLE AS ward_rate_90, c.c90::DOUBLE AS county_rate_90, (w.w90 - c.c90)::DOUBLE AS rate_gap_90,
  w.w120::DOUBLE AS ward_rate_120, c.c120::DOUBLE AS county_rate_120, (w.w120 - c.c120)::DOUBLE AS rate_gap_120
FROM w JOIN c ON w.county IS NOT DISTINCT FROM c.county
