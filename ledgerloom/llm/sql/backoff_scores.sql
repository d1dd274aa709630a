WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
trigrams AS (
    SELECT document, place, lag(word, 2) OVER in_order AS a, lag(word) OVER in_order AS b, word AS c
    FROM (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW in_order AS (PARTITION BY document ORDER BY place)
),
others AS (
    SELECT
        document,
        place,
        greatest(count(*) OVER () - 1, 1) AS n0,
        count(*) OVER (PARTITION BY c) - 1 AS n1,
        count(*) OVER (PARTITION BY b, c) - 1 AS n2,
        count(*) OVER (PARTITION BY a, b, c) - 1 AS n3
    FROM trigrams
),
scores AS (
    SELECT document, CASE
        WHEN place >= 3 AND n3 > 0 THEN n3 / lag(n2) OVER in_order
        WHEN place >= 2 AND n2 > 0 THEN pow(0.4, least(place, 3) - 2) * n2 / lag(n1) OVER in_order
        ELSE pow(0.4, least(place, 3) - 1) * greatest(n1, 0.4) / n0
    END AS score
    FROM others
    WINDOW in_order AS (PARTITION BY document ORDER BY place)
)
SELECT
    doc_id,
    count(score) AS n_words,
    coalesce(sum(ln(score)), 0) AS log_score,
    exp(-avg(ln(score))) AS perplexity
FROM worded LEFT JOIN scores USING (document)
GROUP BY document, doc_id
