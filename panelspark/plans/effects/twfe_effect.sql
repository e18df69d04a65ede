-- uses: county_outcomes
WITH complete AS (
    SELECT *, (own_cohort BETWEEN 1 AND ano)::INT AS d
    FROM county_outcomes
    QUALIFY count(*) OVER (PARTITION BY countyreal) = (SELECT count(DISTINCT ano) FROM county_outcomes)
),
demeaned AS (
    SELECT countyreal,
           d - avg(d) OVER (PARTITION BY countyreal) - avg(d) OVER (PARTITION BY ano) + avg(d) OVER () AS r,
           lemp - avg(lemp) OVER (PARTITION BY countyreal) - avg(lemp) OVER (PARTITION BY ano) + avg(lemp) OVER () AS y
    FROM complete
),
counties AS (
    SELECT *, CASE WHEN sum(rr) OVER () > 1e-9 THEN sum(ry) OVER () / sum(rr) OVER () END AS slope
    FROM (SELECT sum(r * y) AS ry, sum(r * r) AS rr, count(*) AS n FROM demeaned GROUP BY countyreal)
)
SELECT max(slope) AS beta, sqrt(sum((ry - slope * rr) ^ 2)) / sum(rr) AS se,
       count(*) AS n_units, coalesce(sum(n), 0)::BIGINT AS n_obs,
       (SELECT count(DISTINCT countyreal) FROM county_panel) - count(*) AS n_dropped
FROM counties
