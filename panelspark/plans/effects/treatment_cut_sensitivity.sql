-- uses: outcome_changes, labelled_by_cut, paired_municipalities
WITH samples AS (
    SELECT cut, 'unmatched' AS design, id_municipio, arm FROM labelled_by_cut
    UNION ALL
    SELECT cut, 'matched', id_municipio, arm
    FROM labelled_by_cut JOIN paired_municipalities USING (cut, id_municipio)
    WHERE stage = 'caliper_0.25'
)
SELECT cut, design, setor,
       count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
       avg(change) FILTER (arm = 1) - avg(change) FILTER (arm = 0) AS att,
       sqrt(var_pop(change) FILTER (arm = 1) / n_treated + var_pop(change) FILTER (arm = 0) / n_control) AS se
FROM (SELECT *, firms AS change FROM outcome_changes JOIN samples USING (id_municipio))
GROUP BY cut, design, setor
HAVING n_treated > 0 AND n_control > 0
