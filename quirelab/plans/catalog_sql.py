"""Reference DuckDB queries for the catalog jobs."""

from quirelab.plans.inputs_sql import pieces

_SUBJECT_TERMS = pieces("translate(nullif(subjects, 'set()'), '{}''', '')", ",| -- ")

_REAL_AUTHOR_FILTER = """author_name NOT IN
    ('Anonyme', 'Anonymous', 'Anonymous, Anonymous', 'Various', 'Various, Various', 'Verschillende')"""
_ASCII_NAME_FILTER = r"regexp_full_match(author_name, '[A-Za-z, \t-\r]*')"

_RANKED_CTE = f"""
works AS (
    SELECT DISTINCT * FROM work_metadata
    WHERE languages = '[''en'']' AND media_type = 'Text' AND subjects <> 'set()'
),
terms AS (SELECT work_id, unnest({_SUBJECT_TERMS}) AS term FROM works),
scores AS (
    SELECT term, if(row_number() OVER (ORDER BY count(*) DESC, term) <= 10, 0, count(*)) AS score
    FROM terms GROUP BY term
),
ranked AS (
    SELECT *, subject_set[1] AS sub_a, subject_set[2] AS sub_b, subject_set[3] AS sub_c
    FROM (
        SELECT work_id, list(term ORDER BY score DESC, term) AS subject_set
        FROM (SELECT DISTINCT * FROM terms) JOIN scores USING (term) GROUP BY work_id
    )
),
slots AS (
    SELECT slot, subject, count(*) AS works
    FROM (SELECT unnest(['a', 'b', 'c']) AS slot, unnest([sub_a, sub_b, sub_c]) AS subject FROM ranked)
    WHERE subject IS NOT NULL GROUP BY ALL
),
places AS (
    SELECT slot, subject, row_number() OVER (PARTITION BY slot ORDER BY works DESC, subject)::INT AS place
    FROM slots WHERE slot = 'c' OR subject NOT IN ('etc.', '...', '19th century') QUALIFY place <= 20
)"""

SEEDS_CTE = f"""{_RANKED_CTE},
seeds AS (
    SELECT work_id, title, author, birth_year, death_year, downloads, sub_a, sub_b, sub_c
    FROM works JOIN ranked USING (work_id)
    WHERE sub_a IN (SELECT subject FROM places)
        AND author IS NOT NULL AND birth_year IS NOT NULL AND death_year IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY author) >= 5
)"""

_ENGLISH_COUNTS_CTE = """
counts AS (
    SELECT author_id, author_name, count(DISTINCT book_id) AS n_books,
        count(DISTINCT book_id) FILTER (type_code = 5) AS n_texts
    FROM authors JOIN book_authors USING (author_id) JOIN books USING (book_id)
    WHERE language_code = 1 GROUP BY ALL
)"""

FEED_TEXTS_CTE = "feed AS (SELECT DISTINCT * FROM catalog_feed WHERE media_type = 'Text' AND languages = 'en')"

CATALOG_CSV_LOAD = f"""
SELECT work_id, try_cast(regexp_extract(work_id, '^WK([0-9]+)$', 1) AS BIGINT) AS public_id,
    nullif(title, '') AS title, nullif(author, '') AS author, birth_year, death_year, downloads,
    nullif(media_type, '') AS media_type,
    {pieces("translate(languages, '[]''', '')", ",")} AS language_list,
    {_SUBJECT_TERMS} AS subject_terms
FROM (SELECT DISTINCT * FROM work_metadata)
"""

RANKED_SUBJECTS = f"WITH {_RANKED_CTE} SELECT * FROM ranked"

TOP_SUBJECTS = f"""
WITH {_RANKED_CTE}
SELECT subject,
    max(place) FILTER (slot = 'a') AS place_a,
    max(place) FILTER (slot = 'b') AS place_b,
    max(place) FILTER (slot = 'c') AS place_c,
    coalesce(max(works) FILTER (slot = 'a'), 0) AS works_a,
    coalesce(max(works) FILTER (slot = 'b'), 0) AS works_b,
    coalesce(max(works) FILTER (slot = 'c'), 0) AS works_c
FROM slots LEFT JOIN places USING (slot, subject) GROUP BY subject HAVING count(place) > 0
"""

SEED_WORKS = f"WITH {SEEDS_CTE} SELECT * FROM seeds"

CATALOG_WIDE = """
SELECT DISTINCT book_id, public_id, author_id, author_name, title
FROM books
LEFT JOIN (SELECT * FROM book_authors JOIN authors USING (author_id)) USING (book_id)
LEFT JOIN titles USING (book_id)
"""

PROLIFIC_AUTHORS = f"""
WITH {_ENGLISH_COUNTS_CTE}
SELECT author_id, author_name, n_books AS english_books, rank() OVER (ORDER BY n_books DESC) AS place,
    {_ASCII_NAME_FILTER} AS ascii_name
FROM counts WHERE n_books >= 5 AND {_REAL_AUTHOR_FILTER}
"""

AUTHOR_BIBLIOGRAPHIES = """
SELECT author_id, author_name, book_id, public_id,
    coalesce(list(DISTINCT title ORDER BY title) FILTER (title IS NOT NULL), []) AS titles
FROM authors JOIN book_authors USING (author_id) JOIN books USING (book_id) LEFT JOIN titles USING (book_id)
WHERE language_code = 1 GROUP BY ALL
"""

CATALOG_SUMMARY = f"""
WITH {_ENGLISH_COUNTS_CTE}
SELECT 'english_books' AS measure, count(*) AS total FROM books WHERE language_code = 1
UNION ALL SELECT 'author_names', count(DISTINCT author_name) FROM authors
UNION ALL SELECT 'authors_with_text', count(*) FROM counts WHERE n_texts >= 1
UNION ALL SELECT 'authors_with_5_texts', count(*) FROM counts WHERE n_texts >= 5
UNION ALL SELECT 'authors_with_50_books', count(*) FROM counts WHERE n_books >= 50
UNION ALL SELECT 'named_with_5_books', count(*) FROM counts WHERE n_books >= 5 AND {_REAL_AUTHOR_FILTER}
UNION ALL SELECT 'ascii_with_exactly_5', count(*) FROM counts
    WHERE n_books = 5 AND {_REAL_AUTHOR_FILTER} AND {_ASCII_NAME_FILTER}
"""

SUBJECT_TOP_DOWNLOADS = f"""
WITH headed AS (
    SELECT DISTINCT book_id, downloads, unnest({pieces("subjects", ";")}) AS heading
    FROM books JOIN catalog_feed USING (public_id)
),
headings AS (
    SELECT heading, count(*) AS heading_books,
        row_number() OVER (ORDER BY count(*) DESC, heading)::INT AS heading_place
    FROM headed GROUP BY heading QUALIFY heading_place <= 25
)
SELECT heading,
    row_number() OVER (PARTITION BY heading ORDER BY downloads DESC NULLS LAST, book_id, title)::INT AS place,
    heading_place, heading_books, book_id, title, downloads
FROM headed JOIN headings USING (heading)
LEFT JOIN (SELECT DISTINCT * FROM titles WHERE title IS NOT NULL) USING (book_id)
QUALIFY place <= 25
"""

SHELF_COUNTS = """
SELECT shelf, count(*) AS english_books, count(*) / sum(count(*)) OVER () AS share
FROM books WHERE language_code = 1 GROUP BY shelf
"""

TAG_FREQUENCIES = f"""
WITH {FEED_TEXTS_CTE},
lists AS (
    SELECT 'subject' AS kind, public_id, subjects AS raw FROM feed
    UNION ALL SELECT 'shelf', public_id, shelves FROM feed
),
entries AS (
    SELECT kind, public_id, is_first, unnest({pieces("raw", ";")}) AS entry
    FROM (SELECT *, public_id = min(public_id) OVER (PARTITION BY kind, raw) AS is_first FROM lists)
),
tags AS (SELECT *, unnest(if(kind = 'subject', {pieces("entry", " -- ")}, [entry])) AS tag FROM entries)
SELECT kind, tag, count(*) AS occurrences, count(DISTINCT public_id) AS works,
    count(*) FILTER (is_first) AS list_occurrences
FROM tags GROUP BY ALL
"""

SUBJECT_INVENTORY = f"""
WITH {FEED_TEXTS_CTE},
lists AS (SELECT {pieces("subjects", ";")} AS headings FROM feed)
SELECT subject, bool_or(whole) AS is_heading, bool_or(NOT whole) AS is_major
FROM (
    SELECT unnest(headings) AS subject, true AS whole FROM lists
    UNION ALL SELECT unnest({pieces("headings[-1]", " -- ")}), false FROM lists
)
GROUP BY subject
"""
