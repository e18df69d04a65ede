-- uses: matching_master
WITH RECURSIVE treated AS (SELECT * FROM matching_master WHERE treat_quintil = 1),
located AS (SELECT * FROM treated WHERE longitude <> 0 OR latitude <> 0),
links AS MATERIALIZED (
    SELECT a.id_municipio AS here, b.id_municipio AS there
    FROM located a JOIN located b ON 2 * 6378.388 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) < 30
),
reached AS (
    SELECT id_municipio, id_municipio AS here FROM treated
    UNION
    SELECT id_municipio, there FROM reached JOIN links USING (here)
)
SELECT id_municipio, cluster_id, count(*) OVER area AS cluster_size, sum(populacao) OVER area AS cluster_populacao
FROM (SELECT id_municipio, min(here) AS cluster_id FROM reached GROUP BY ALL) JOIN treated USING (id_municipio)
WINDOW area AS (PARTITION BY cluster_id)
