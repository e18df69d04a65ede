-- uses: identified_fetches, early_payment_months, clean_ids
WITH measured AS (
    SELECT *, CASE WHEN populacao = 0 THEN if(intensidade_bruta > 0, 1, NULL)
                   WHEN intensidade_bruta / populacao > 1 THEN 1
                   ELSE intensidade_bruta / populacao END AS intensidade_relativa
    FROM (SELECT id_municipio, min(municipio) AS municipio, min(estado) AS estado FROM identified_fetches GROUP BY ALL)
    JOIN (SELECT id_municipio, intensidade_bruta FROM early_payment_months WHERE month_no = 1) USING (id_municipio)
    JOIN (
        SELECT clean_id AS id_municipio, max(populacao)::DOUBLE AS populacao
        FROM municipal_population p JOIN clean_ids ON code = p.id_municipio
        WHERE ano = 2020
        GROUP BY clean_id
    ) USING (id_municipio)
),
ranked AS (
    SELECT *, count(intensidade_relativa) OVER () AS n,
           CASE WHEN intensidade_relativa IS NOT NULL
                THEN row_number() OVER (ORDER BY intensidade_relativa NULLS LAST, id_municipio) END AS rank_no
    FROM measured
)
SELECT * EXCLUDE (n),
       CASE WHEN n > 1 THEN if(rank_no = 1, 1, ceil((rank_no - 1) * 3 / (n - 1)))::INT END AS tercil,
       CASE WHEN n > 1 THEN if(rank_no = 1, 1, ceil((rank_no - 1) * 4 / (n - 1)))::INT END AS quartil,
       CASE WHEN n > 1 THEN if(rank_no = 1, 1, ceil((rank_no - 1) * 5 / (n - 1)))::INT END AS quintil
FROM ranked
