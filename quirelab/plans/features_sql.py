"""DuckDB reference queries for the feature jobs."""

from quirelab.plans.inputs_sql import (
    COMPONENTS_CTE,
    FIRST_SEEN,
    LONG_TOKENS_CTE,
    MEAN_VECTORS_CTE,
    TOKENS_CTE,
)

DOC_TERM_MATRIX = f"""
WITH {TOKENS_CTE},
terms AS (
    SELECT token, row_number() OVER (ORDER BY {FIRST_SEEN})::INT AS column_no
    FROM tokens GROUP BY token HAVING count(*) >= 2
)
SELECT passage_id, column_no, token AS term, term_count::INT AS term_count
FROM frequencies JOIN terms USING (token)
UNION ALL SELECT passage_id, 0, '<BIAS>', 1 FROM passages
"""

TERM_POSTINGS = f"""
WITH {TOKENS_CTE},
placed AS (
    SELECT *, ((row_number() OVER (PARTITION BY token ORDER BY passage_id) - 1) // 1000)::INT AS block_no,
        count(*) OVER (PARTITION BY token) AS n_documents
    FROM frequencies ANTI JOIN stop_words USING (token)
)
SELECT token, block_no, n_documents, list(passage_id ORDER BY passage_id) AS passage_ids,
    list(term_count::INT ORDER BY passage_id) AS term_counts
FROM placed GROUP BY ALL
"""

TERM_COOCCURRENCE = f"""
WITH {TOKENS_CTE},
held AS (
    SELECT passage_id, token, count(*) OVER (PARTITION BY token) AS n
    FROM frequencies ANTI JOIN stop_words USING (token)
    QUALIFY n >= 20 AND 5 * n <= 4 * (SELECT count(*) FROM passages)
)
SELECT a.token AS term_a, b.token AS term_b, count(*) AS n_documents
FROM held a JOIN held b ON a.passage_id = b.passage_id AND a.token < b.token GROUP BY ALL
"""

BAG_OF_WORDS = f"""
WITH {LONG_TOKENS_CTE},
terms AS (
    SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS term_id, count(*) AS fitted_documents
    FROM frequencies ANTI JOIN stop_words USING (token) WHERE source_run = 'main' GROUP BY token
    HAVING count(*) >= 2 AND 20 * count(*) <= 19 * (SELECT count(*) FROM passages WHERE source_run = 'main')
)
SELECT passage_id, term_id, token AS term, term_count::INT AS term_count, fitted_documents
FROM frequencies JOIN terms USING (token)
"""

TFIDF_NGRAMS = f"""
WITH {LONG_TOKENS_CTE},
grams AS (
    SELECT 1 AS n, passage_id, token AS term FROM tokens
    UNION ALL
    SELECT 2, passage_id, token || ' ' || lead(token) OVER (PARTITION BY passage_id ORDER BY pos) FROM tokens
),
cells AS (
    SELECT n, passage_id, term, count(*)::INT AS term_count,
        count(*) OVER (PARTITION BY n, term) AS n_documents
    FROM grams WHERE term IS NOT NULL GROUP BY n, passage_id, term
),
weighted AS (
    SELECT *, term_count * (ln((1 + (SELECT count(*) FROM passages)) / (1 + n_documents)) + 1) AS raw
    FROM cells
)
SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY n, passage_id)) AS weight FROM weighted
"""


def _quantile(q: float) -> str:
    """Build SQL for quantile ``q`` of ``n`` values, where the sorted list ``counts`` holds only the non-zero ones."""
    position = f"({q} * (n - 1))"
    low, high = (
        f"({round_fn}({position})::BIGINT - n + len(counts))"
        for round_fn in ("floor", "ceil")
    )
    low, high = (f"if({index} < 0, 0, counts[{index} + 1])" for index in (low, high))
    return f"({low} + ({position} - floor({position})) * ({high} - {low}))::DOUBLE"


TERM_STATISTICS = f"""
WITH {LONG_TOKENS_CTE},
terms AS (
    SELECT token AS term, list(term_count ORDER BY term_count) AS counts, sum(term_count) AS total,
        sum(term_count * term_count) AS squares, (SELECT count(*) FROM passages) AS n
    FROM frequencies GROUP BY token
)
SELECT term, n AS n_documents, total / n AS mean_count,
    sqrt((squares - total * total / n) / nullif(n - 1, 0)) AS std_count,
    if(len(counts) < n, 0, counts[1])::INT AS min_count,
    {_quantile(0.25)} AS q25, {_quantile(0.5)} AS q50, {_quantile(0.75)} AS q75, counts[-1]::INT AS max_count
FROM terms
"""

TOPIC_COHERENCE = f"""
WITH {TOKENS_CTE},
top AS (
    SELECT topic, token, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, token) AS place
    FROM tokens ANTI JOIN stop_words USING (token) WHERE topic IS NOT NULL
    GROUP BY topic, token QUALIFY place <= 20
),
held AS (
    SELECT topic, place, token, list(passage_id) AS ids, (SELECT count(*) FROM passages) AS n
    FROM top JOIN frequencies USING (token) GROUP BY topic, place, token
),
scores AS (
    SELECT i.topic,
        avg(ln((len(list_intersect(i.ids, j.ids)) / i.n + 1e-12) / (len(j.ids) / i.n))) AS coherence
    FROM held i JOIN held j ON i.topic = j.topic AND j.place < i.place GROUP BY i.topic
)
SELECT topic, top_terms, coherence, avg(coherence) OVER () AS mean_coherence
FROM scores JOIN (SELECT topic, list(token ORDER BY place) AS top_terms FROM top GROUP BY topic) USING (topic)
"""

FEATURE_SETS = f"""
WITH weights AS MATERIALIZED ({TFIDF_NGRAMS}),
cells AS (
    SELECT 'tfidf_' || n AS feature_set, passage_id, weight AS x FROM weights
    UNION ALL SELECT 'counts', passage_id, term_count FROM weights WHERE n = 1
    UNION ALL (
        WITH {TOKENS_CTE}, {COMPONENTS_CTE}, {MEAN_VECTORS_CTE}
        SELECT 'mean_vector', passage_id, unnest(vector) FROM mean_vectors
    )
),
widths AS (
    SELECT unnest(['counts', 'tfidf_1']) AS feature_set, count(DISTINCT term) AS width
    FROM weights WHERE n = 1
    UNION ALL SELECT 'tfidf_2', count(DISTINCT term) FROM weights WHERE n = 2
    UNION ALL SELECT 'mean_vector', max(len(vector)) FROM word_vectors
)
SELECT feature_set, passage_id, width, coalesce(sum(abs(x)), 0) AS l1_norm,
    coalesce(sqrt(sum(x * x)), 0) AS l2_norm
FROM (SELECT passage_id, unnest(['counts', 'tfidf_1', 'tfidf_2', 'mean_vector']) AS feature_set FROM passages)
JOIN widths USING (feature_set) LEFT JOIN cells USING (feature_set, passage_id) GROUP BY ALL
"""
