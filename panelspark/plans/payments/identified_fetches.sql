SELECT printf('%07d', TRY_CAST(trunc(municipio_ibge) AS BIGINT)) AS id_municipio, *
FROM payment_months
WHERE isfinite(municipio_ibge)
