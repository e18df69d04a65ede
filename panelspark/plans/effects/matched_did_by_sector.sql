-- uses: outcome_changes
SELECT outcome, setor,
       count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
       avg(change) FILTER (arm = 1) - avg(change) FILTER (arm = 0) AS att,
       sqrt(var_pop(change) FILTER (arm = 1) / n_treated + var_pop(change) FILTER (arm = 0) / n_control) AS se,
       att - 1.959964 * se AS ci_low, att + 1.959964 * se AS ci_high
FROM (
    SELECT setor, treat_quintil AS arm, unnest(['firms', 'jobs']) AS outcome, unnest([firms, jobs]) AS change
    FROM outcome_changes
    WHERE keep_match_quintil = 1
)
GROUP BY outcome, setor
HAVING n_treated > 0 AND n_control > 0
