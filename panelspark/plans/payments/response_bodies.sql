SELECT *, CASE WHEN json_type(body, '$.value') = 'ARRAY' THEN json_extract(body, '$.value[*]') END AS records
FROM (
    SELECT response_id, data_base, http_status,
           CASE WHEN http_status = 200 AND json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload END AS body
    FROM payment_responses
)
