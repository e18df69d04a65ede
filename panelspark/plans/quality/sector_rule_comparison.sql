-- uses: classified_sites, classified_filings
WITH divisions AS (
    SELECT coalesce(division, 0) AS division, sum(sites)::BIGINT AS n_sites, coalesce(sum(jobs), 0)::BIGINT AS n_jobs
    FROM (
        SELECT division, 1 AS sites, 0 AS jobs FROM classified_sites
        UNION ALL SELECT division, 0, quantidade_vinculos_ativos FROM classified_filings
    )
    GROUP BY 1
)
SELECT division,
       coalesce(goods, government, services, 'Outros') AS setor_strict,
       coalesce(goods, government, 'Servicos') AS setor_default,
       coalesce(goods, services, 'Outros') AS setor_last_wins,
       (setor_strict = setor_default AND setor_strict = setor_last_wins)::INT AS rules_agree, n_sites, n_jobs
FROM (
    SELECT *,
           CASE WHEN division BETWEEN 1 AND 3 THEN 'Agro' WHEN division BETWEEN 5 AND 33 THEN 'Industria' END AS goods,
           CASE WHEN division = 84 THEN 'Setor Publico' END AS government,
           CASE WHEN division >= 35 THEN 'Servicos' END AS services
    FROM divisions
)
