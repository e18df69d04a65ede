-- uses: weighted_cells
SELECT kind, at_value, sum(att * share) AS att, count(*) AS n_cells FROM weighted_cells GROUP BY ALL
