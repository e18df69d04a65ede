-- uses: mahalanobis_distances
WITH RECURSIVE lists AS MATERIALIZED (
    SELECT stage, cut, cod_regiao, treated_id, list(control_id ORDER BY distance, control_id) AS controls,
           row_number() OVER (PARTITION BY stage, cut, cod_regiao ORDER BY treated_id) AS turn
    FROM mahalanobis_distances
    JOIN (VALUES ('caliper_0.25', 0.25), ('caliper_0.5', 0.5), ('caliper_1', 1), ('no_caliper', NULL)) s(stage, caliper)
      ON coalesce(widest_gap <= caliper, true) AND (cut = 'quintil' OR caliper = 0.25)
    GROUP BY stage, cut, cod_regiao, treated_id
),
turns AS (
    SELECT stage, cut, cod_regiao, turn, treated_id, controls[1] AS control_id, []::VARCHAR[] AS taken
    FROM lists
    WHERE turn = 1
    UNION ALL
    SELECT stage, cut, cod_regiao, l.turn, l.treated_id,
           [c FOR c IN controls IF c IS DISTINCT FROM control_id AND NOT list_contains(taken, c)][1],
           list_append(taken, control_id)
    FROM turns t JOIN lists l USING (stage, cut, cod_regiao)
    WHERE l.turn = t.turn + 1
)
SELECT stage, cut, treated_id, control_id, cod_regiao, distance
FROM turns JOIN mahalanobis_distances USING (cut, cod_regiao, treated_id, control_id)
