-- uses: outcome_changes, matched_did_by_sector, matching_master
WITH influences AS (
    SELECT *, (change - avg(change) OVER own_group) / count(*) OVER own_group * (2 * arm - 1) AS influence
    FROM (
        SELECT id_municipio, setor, treat_quintil AS arm,
               unnest(['firms', 'jobs']) AS outcome, unnest([firms, jobs]) AS change
        FROM outcome_changes
        WHERE keep_match_quintil = 1
    )
    WINDOW own_group AS (PARTITION BY outcome, setor, arm)
), located AS (
    SELECT id_municipio, outcome, setor, influence, radians(longitude) AS east, radians(latitude) AS north
    FROM influences JOIN matching_master USING (id_municipio)
    WHERE longitude <> 0 OR latitude <> 0
), pairs AS (
    SELECT outcome, setor, a.influence * b.influence AS product, 2 * 6378.388 * asin(least(1, sqrt(
               sin((b.north - a.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2
           ))) AS km
    FROM located a JOIN located b USING (outcome, setor)
    WHERE a.id_municipio < b.id_municipio
), variances AS (
    SELECT outcome, setor, cutoff_km, att, se, count(km) FILTER (km < cutoff_km) AS n_close_pairs,
           se ^ 2 + 2 * coalesce(sum((1 - km / cutoff_km) * product) FILTER (km < cutoff_km), 0) AS variance
    FROM matched_did_by_sector LEFT JOIN pairs USING (outcome, setor), unnest([30, 100, 200]) AS cutoffs (cutoff_km)
    GROUP BY outcome, setor, cutoff_km, att, se
)
SELECT * EXCLUDE (variance), sqrt(if(variance >= 0, variance, NULL)) AS se_spatial,
       att - 1.959964 * se_spatial AS ci_low, att + 1.959964 * se_spatial AS ci_high
FROM variances
