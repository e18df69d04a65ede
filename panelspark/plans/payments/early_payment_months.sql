-- uses: newest_counts
SELECT *, avg(qt_pagadorpf) OVER (PARTITION BY id_municipio) AS intensidade_bruta
FROM (
    SELECT id_municipio, (row_number() OVER (PARTITION BY id_municipio ORDER BY anomes))::INT AS month_no,
           anomes, qt_pagadorpf
    FROM newest_counts
)
WHERE month_no <= 6
