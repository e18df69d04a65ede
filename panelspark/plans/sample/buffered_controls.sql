-- uses: distances_to_treated
SELECT DISTINCT cut, id_municipio FROM distances_to_treated WHERE arm = 0 AND km < 30
