-- Per document: its words, and the places at which one of the three base phrases stands.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER in_order = 'license' THEN word
        WHEN [word, lead(word) OVER in_order, lead(word, 2) OVER in_order] = ['general', 'public', 'license'] THEN 'gpl'
    END AS label
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, max(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (SELECT * FROM labelled WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
