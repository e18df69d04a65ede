SELECT anomes::INT AS anomes, row_number() OVER (ORDER BY anomes) AS place
FROM range(202011, 202413) AS months(anomes)
WHERE anomes % 100 BETWEEN 1 AND 12
