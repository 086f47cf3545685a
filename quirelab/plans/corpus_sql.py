"""DuckDB reference queries for the corpus jobs that do not use random sampling."""

from quirelab.plans.inputs_sql import WHITESPACE_CHARS, TOKENS_CTE

_WORD_CHARS = r"\p{L}\p{N}_"

MERGED_BOOK_TEXT = """
SELECT source_run, work_id, first(author_id ORDER BY passage_id) AS author_id,
    first(title ORDER BY passage_id) AS title, count(*) AS n_passages,
    string_agg(array_to_string(excerpt, ' '), ' ' ORDER BY passage_id) AS merged_text
FROM passages GROUP BY source_run, work_id
"""

CLEANED_TOKENS = rf"""
WITH {TOKENS_CTE},
content AS (
    SELECT passage_id, list(token ORDER BY pos) AS kept FROM tokens ANTI JOIN stop_words USING (token)
    GROUP BY passage_id
)
SELECT passage_id,
    regexp_replace(text, '[!-/:-@\[-`{{-~]', ' ', 'g') AS spaced_text,
    lower(regexp_replace(text, '[^{_WORD_CHARS}{WHITESPACE_CHARS}]', '', 'g')) AS plain_text,
    len(words)::INT AS n_words,
    len(regexp_extract_all(text, '[{_WORD_CHARS}]{{2,}}'))::INT AS n_long_words,
    len(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+'))::INT AS n_pieces,
    len(regexp_extract_all(text, '[^{_WORD_CHARS}{WHITESPACE_CHARS}]'))::INT AS n_symbols,
    coalesce(kept, []) AS content_tokens
FROM (SELECT *, array_to_string(excerpt, ' ') AS text FROM docs) LEFT JOIN content USING (passage_id)
"""

TOP_WORDS = f"""
WITH {TOKENS_CTE},
counts AS (SELECT token, count(*) AS occurrences FROM tokens GROUP BY token)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY occurrences DESC, token)::INT AS place,
    token, occurrences
FROM (
    SELECT 'all' AS list_name, * FROM counts
    UNION ALL SELECT 'content', * FROM counts ANTI JOIN stop_words USING (token)
)
QUALIFY place <= if(list_name = 'all', 20, 5000)
"""

WORD_COUNTS_STREAM = f"""
WITH {TOKENS_CTE}
SELECT token, count(*) AS occurrences, count(DISTINCT passage_id) AS n_documents,
    min(passage_id) AS first_passage_id, count(*) >= 5 AS in_vocabulary
FROM tokens GROUP BY token
"""

CORPUS_PROFILE = f"""
WITH {TOKENS_CTE}
SELECT source_run, count(*) AS n_rows, count(DISTINCT (work_id, text_lines)) AS n_passages,
    count(DISTINCT work_id) AS n_works, count(DISTINCT author_id) AS n_authors,
    count(DISTINCT topic) AS n_topics, sum(len(words))::BIGINT AS n_tokens,
    (SELECT count(DISTINCT token) FROM tokens t WHERE t.source_run = docs.source_run) AS n_distinct_tokens,
    min(len(words))::INT AS shortest, max(len(words))::INT AS longest
FROM docs GROUP BY source_run
"""

PASSAGE_SENTIMENT = f"""
WITH {TOKENS_CTE},
rated AS (
    SELECT * FROM tokens JOIN lexicon ON token = word WHERE polarity IS NOT NULL AND subjectivity IS NOT NULL
)
SELECT passage_id, count(token)::INT AS rated_tokens, coalesce(round(avg(polarity), 12), 0) AS polarity,
    coalesce(round(avg(subjectivity), 12), 0) AS subjectivity
FROM passages LEFT JOIN rated USING (passage_id) GROUP BY passage_id
"""

CORPUS_PREFIX = """
WITH placed AS (
    SELECT passage_id, text,
        (sum(length(text) + 1) OVER (ORDER BY passage_id) - length(text) - 1)::BIGINT AS start_offset,
        (3 * (sum(length(text) + 1) OVER () - 1) // 10)::BIGINT AS cut
    FROM (SELECT passage_id, array_to_string(excerpt, ' ') AS text FROM passages)
)
SELECT passage_id, start_offset, left(text, cut - start_offset) AS kept_text,
    start_offset + length(text) > cut AS is_cut
FROM placed WHERE start_offset < cut
"""

LABEL_DISTRIBUTION = """
SELECT field, label, count(*) AS n_rows, count(DISTINCT work_id) AS n_works,
    count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
    rank() OVER (PARTITION BY field ORDER BY count(*) DESC) AS place
FROM (
    SELECT work_id, unnest(['author_id', 'topic', 'second_topic']) AS field,
        unnest([author_id::VARCHAR, topic, second_topic]) AS label
    FROM passages
)
WHERE label IS NOT NULL GROUP BY field, label
"""

LABEL_CODES = """
WITH author_codes AS (
    SELECT author_id, (row_number() OVER (ORDER BY author_id) - 1)::INT AS author_code
    FROM passages WHERE author_id IS NOT NULL GROUP BY author_id
),
topic_codes AS (
    SELECT topic, (row_number() OVER (ORDER BY topic) - 1)::INT AS topic_code,
        (row_number() OVER (ORDER BY min(passage_id)) - 1)::INT AS topic_seen_code, count(*) OVER () AS width
    FROM passages WHERE topic IS NOT NULL GROUP BY topic
)
SELECT passage_id, author_code, topic_code, topic_seen_code,
    list_transform(range(width), lambda i: (i = topic_code)::INT) AS topic_one_hot
FROM passages LEFT JOIN author_codes USING (author_id) LEFT JOIN topic_codes USING (topic)
"""

BALANCED_TOPICS = """
SELECT passage_id, work_id, topic, topic_rows,
    row_number() OVER (PARTITION BY topic ORDER BY passage_id)::INT AS place
FROM passages JOIN (
    SELECT topic, count(*) AS topic_rows FROM passages WHERE topic IS NOT NULL
    GROUP BY topic ORDER BY topic_rows DESC, topic LIMIT 10
) USING (topic)
QUALIFY place <= 100
"""
