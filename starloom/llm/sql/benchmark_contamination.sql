WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, lowered FROM ${lowered_documents}
        UNION ALL SELECT true, doc_id, lowered
        FROM (WITH documents AS (SELECT item_id AS doc_id, text FROM benchmark) FROM ${lowered_documents})
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS content
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 10)
),
found AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item_id, d.place, d.width, d.place - i.place AS shift,
           d.place - row_number() OVER (PARTITION BY d.id, i.id, d.place - i.place ORDER BY d.place) AS stretch
    FROM windows d JOIN windows i ON d.content = i.content AND i.is_item AND NOT d.is_item
),
matches AS (
    SELECT doc_id, item_id, range(min(place), max(place + width)) AS places FROM found
    GROUP BY doc_id, item_id, shift, stretch
),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS words_hit, max(len(places)) AS longest,
           list_sort(list(DISTINCT item_id)) AS items
    FROM matches GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
       coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits ON hits.doc_id = id WHERE NOT is_item
