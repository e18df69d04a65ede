-- uses: county_outcomes
SELECT cohort, o.ano, o.countyreal, o.own_cohort, (o.own_cohort = cohort)::INT AS arm, o.lemp - b.lemp AS change, b.lpop
FROM (SELECT DISTINCT own_cohort AS cohort FROM county_outcomes WHERE own_cohort > 0)
JOIN county_outcomes o ON true
JOIN county_outcomes b ON b.countyreal = o.countyreal AND b.ano = if(o.ano >= cohort, cohort - 1, o.ano - 1)
