"""DuckDB equivalents of the queries that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        concat(
            if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, filter_order[:step - 1], '') != failed AS gone
    FROM judged, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (NOT gone AND NOT fails) AS kept,
    count(*) FILTER (NOT gone AND fails) AS removed,
    count(*) FILTER (gone AND fails) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
    count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""

SOURCE_DIFFERENCES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
),
occurrences AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (SELECT lang, term, count(*) AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT row_no) >= 10),
sources AS (SELECT DISTINCT lang, source FROM texts),
overall AS (
    SELECT lang, term, 1 + 1000000000 * (n::HUGEINT + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q FROM kept
),
shares AS (
    SELECT lang, source, term, q, coalesce(counted.n, 0)::HUGEINT AS times,
        1 + 1000000000 * (times + 2) // sum(times + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN overall USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) AS counted
        USING (lang, source, term)
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources AS others(lang, item) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE times > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
