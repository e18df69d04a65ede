-- uses: greedy_pairs
SELECT treated_id, control_id, cod_regiao, distance FROM greedy_pairs WHERE cut = 'quintil' AND stage = 'caliper_0.25'
