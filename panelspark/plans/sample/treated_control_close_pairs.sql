-- uses: distances_to_treated
SELECT treated_id, id_municipio AS control_id, km, same_region
FROM distances_to_treated
WHERE cut = 'quintil' AND arm = 0 AND both_located AND km < 30
