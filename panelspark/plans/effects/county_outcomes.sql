SELECT DISTINCT countyreal, ano, lemp, lpop, max(first_treat) OVER (PARTITION BY countyreal) AS own_cohort
FROM county_panel
QUALIFY isfinite(lemp)
