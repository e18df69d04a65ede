-- uses: response_bodies, months_since_launch, payments_ingest
SELECT anomes AS data_base,
       count(response_id) AS n_responses,
       count(response_id) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (http_status = 200 AND body IS NULL) AS n_malformed,
       count(body) FILTER (coalesce(len(records), 0) = 0) AS n_empty,
       count(*) FILTER (len(records) > 0) AS n_filled,
       (SELECT count(*) FROM payments_ingest i WHERE i.data_base = anomes) AS n_records
FROM months_since_launch LEFT JOIN response_bodies b ON b.data_base = anomes
GROUP BY anomes
