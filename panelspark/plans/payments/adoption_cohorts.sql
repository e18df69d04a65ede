-- uses: adoption_treatment, newest_counts
SELECT *, coalesce(mes_adocao // 100, 0) AS ano_tratamento
FROM (
    SELECT id_municipio, min(anomes) FILTER (qt_pagadorpf >= 10 * populacao) AS mes_adocao
    FROM adoption_treatment JOIN newest_counts USING (id_municipio)
    WHERE populacao > 0
    GROUP BY ALL
)
