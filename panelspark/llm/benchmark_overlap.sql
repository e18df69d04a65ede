WITH texts AS (
    SELECT * EXCLUDE (text), row_number() OVER () AS text_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM texts, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS places (place)
    WHERE doc_id IS NULL AND len(words) > 0
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id IS NOT NULL
), doc_windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM doc_words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + widths.width)) AS hit
    FROM doc_windows
    CROSS JOIN (SELECT DISTINCT width FROM item_windows) AS widths
    JOIN item_windows ON item_windows.width = widths.width AND passage = array_to_string(ahead[:widths.width], ' ')
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
