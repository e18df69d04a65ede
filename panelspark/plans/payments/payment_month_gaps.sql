-- uses: newest_counts, months_since_launch
WITH missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY id_municipio ORDER BY anomes) AS run
    FROM (SELECT * FROM (SELECT DISTINCT id_municipio FROM newest_counts), months_since_launch)
    ANTI JOIN newest_counts USING (id_municipio, anomes)
)
SELECT id_municipio, min(anomes) AS first_missing, max(anomes) AS last_missing, count(*)::INT AS n_months
FROM missing
GROUP BY id_municipio, run
