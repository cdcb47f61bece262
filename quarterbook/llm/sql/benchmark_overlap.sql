WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), lowered AS (
    SELECT doc_id, item_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM texts
), parts AS (
    -- Each part is a word with the separators before it.
    SELECT doc_id, item_id,
           regexp_extract_all(text, '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS parts
    FROM lowered
), words AS (
    SELECT doc_id, item_id, n_words, place,
           regexp_replace(part, '^[\x00-\x2F\x3A-\x60\x7B-\x7F]+', '') AS word,
           sum(length(part)) OVER (PARTITION BY doc_id, item_id ORDER BY place) AS word_end
    FROM (
        SELECT doc_id, item_id, len(parts) AS n_words, unnest(parts) AS part,
               generate_subscripts(parts, 1) AS place
        FROM parts
    )
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM words
), windows AS (
    SELECT DISTINCT item_id, phrase FROM ahead
    WHERE doc_id IS NULL AND len(phrase) = least(n_words, 10)
), occurrences AS (
    SELECT doc_id, windows.item_id, place, width
    FROM ahead
    JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(ahead.phrase)
    JOIN windows ON windows.phrase = ahead.phrase[1:width]
    WHERE doc_id IS NOT NULL
), hit AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span
    FROM words
    JOIN (SELECT DISTINCT doc_id, unnest(range(place, place + width)) AS place FROM occurrences)
        USING (doc_id, place)
), spans AS (
    SELECT doc_id, sum(n_hit) AS n_hit,
           string_agg(span_start || ':' || span_end, ',' ORDER BY span_start) AS removal_spans
    FROM (
        SELECT doc_id, count(*) AS n_hit, min(word_end - length(word)) AS span_start,
               max(word_end) AS span_end
        FROM hit GROUP BY doc_id, span
    )
    GROUP BY doc_id
), items AS (
    SELECT doc_id, count(*) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT DISTINCT doc_id, item_id FROM occurrences) GROUP BY doc_id
)
SELECT doc_id,
       len(parts) AS n_words,
       CAST(coalesce(n_hit, 0) AS BIGINT) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       spans.n_hit IS NOT NULL AS contaminated,
       coalesce(removal_spans, '') AS removal_spans
FROM parts LEFT JOIN spans USING (doc_id) LEFT JOIN items USING (doc_id)
WHERE doc_id IS NOT NULL
