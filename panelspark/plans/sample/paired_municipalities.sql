-- uses: greedy_pairs
SELECT stage, cut, treated_id AS pair_id, unnest([treated_id, control_id]) AS id_municipio FROM greedy_pairs
