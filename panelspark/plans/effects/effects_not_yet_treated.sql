-- uses: county_changes
SELECT cohort, ano, (ano >= cohort)::INT AS post,
       count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
       avg(change) FILTER (arm = 1) - avg(change) FILTER (arm = 0) AS att,
       sqrt(var_pop(change) FILTER (arm = 1) / n_treated + var_pop(change) FILTER (arm = 0) / n_control) AS se,
       att - 1.959964 * se AS ci_low, att + 1.959964 * se AS ci_high
FROM county_changes
WHERE own_cohort IN (0, cohort) OR own_cohort > ano
GROUP BY cohort, ano
HAVING n_treated > 0 AND n_control > 0
