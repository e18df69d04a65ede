-- uses: mahalanobis_distances
SELECT treated_id, (row_number() OVER (PARTITION BY treated_id ORDER BY distance, control_id))::INT AS neighbour_no,
       control_id, cod_regiao, distance
FROM mahalanobis_distances
WHERE cut = 'quintil'
QUALIFY neighbour_no <= 5
