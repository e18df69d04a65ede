-- uses: firm_stock_opening_balance
SELECT mun, setor, ano, estoque_anterior,
       CASE WHEN estoque_anterior > 0 THEN entradas / estoque_anterior END AS taxa_entrada,
       CASE WHEN estoque_anterior > 0 THEN saidas / estoque_anterior END AS taxa_saida,
       CASE WHEN estoque_anterior > 0 THEN (entradas - saidas) / estoque_anterior END AS crescimento
FROM (SELECT *, estoque_mei - entradas + saidas AS estoque_anterior FROM firm_stock_opening_balance)
