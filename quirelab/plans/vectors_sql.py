"""DuckDB SQL equivalents of the vector jobs that involve no training."""

from quirelab.plans.inputs_sql import (
    COMPONENTS_CTE,
    MEAN_VECTORS_CTE,
    WHITESPACE_CHARS,
    TOKENS_CTE,
    cosine,
)

_ZERO_VECTOR = (
    "list_resize([]::DOUBLE[], (SELECT max(len(vector)) FROM word_vectors), 0)"
)

_INDEXED_WORDS_CTE = """
words AS (
    SELECT word AS token, vector::DOUBLE[] AS vector, row_number() OVER (ORDER BY word) - 1 AS number,
        count(*) OVER () AS size
    FROM word_vectors
)"""

_ATTENTION_CTE = f"""{TOKENS_CTE}, {_INDEXED_WORDS_CTE},
scores AS (
    SELECT w.token, w.head, list_dot_product(w.vector, heads.vector) AS score
    FROM (SELECT *, unnest(range(4)) AS head FROM words) w JOIN words heads ON heads.number = w.head
),
raised AS (
    SELECT passage_id, pos, token, head, exp(score - max(score) OVER (PARTITION BY passage_id, head)) AS e
    FROM tokens JOIN scores USING (token)
),
weights AS (SELECT *, e / sum(e) OVER (PARTITION BY passage_id, head) AS weight FROM raised)"""

WORD_VECTOR_FILES = f"SELECT word, vector FROM word_vectors WHERE regexp_full_match(word, '[^{WHITESPACE_CHARS}]+')"

SIMILAR_WORDS = f"""
WITH {_INDEXED_WORDS_CTE},
scored AS (
    SELECT q.token AS word, c.token AS neighbour, {cosine("q.vector", "c.vector")} AS similarity
    FROM (SELECT * FROM words SEMI JOIN lexicon ON token = word) q JOIN words c ON c.token <> q.token
)
SELECT word,
    row_number() OVER (PARTITION BY word ORDER BY round(similarity, 9) DESC, neighbour)::INT AS place,
    neighbour, similarity
FROM scored QUALIFY place <= 10
"""

PASSAGE_MEAN_VECTORS = f"""
WITH {TOKENS_CTE}, {COMPONENTS_CTE}, {MEAN_VECTORS_CTE}
SELECT passage_id, len(words)::INT AS n_tokens, coalesce(known_tokens, 0)::INT AS known_tokens,
    coalesce(vector, {_ZERO_VECTOR}) AS vector
FROM docs LEFT JOIN mean_vectors USING (passage_id)
"""

LINE_VECTORS = f"""
WITH {COMPONENTS_CTE},
lines AS (
    SELECT passage_id, unnest(range(len(excerpt)))::INT AS line_no, unnest(excerpt) AS line FROM passages
),
means AS (
    SELECT passage_id, line_no, dim, count(*) AS n, avg(x) AS x
    FROM (SELECT *, unnest(regexp_extract_all(lower(line), '[^{WHITESPACE_CHARS}]+')) AS token FROM lines)
    JOIN components USING (token) GROUP BY ALL
)
SELECT passage_id, line_no, coalesce(max(n), 0)::INT AS known_words,
    list(x ORDER BY dim) FILTER (dim IS NOT NULL) AS vector
FROM lines LEFT JOIN means USING (passage_id, line_no) GROUP BY ALL
"""

PASSAGE_MATRICES = f"""
SELECT passage_id, count(*)::INT AS filled_rows,
    list_resize(list(vector ORDER BY line_no), 50, {_ZERO_VECTOR}) AS matrix
FROM ({LINE_VECTORS}) WHERE vector IS NOT NULL GROUP BY passage_id
"""

POOLED_TOKEN_STATES = f"""
WITH {TOKENS_CTE}, {COMPONENTS_CTE},
sums AS (
    SELECT passage_id, dim, sum(x) AS total FROM tokens JOIN components USING (token) WHERE pos < 128
    GROUP BY ALL
),
inputs AS (
    SELECT passage_id, least(len(words), 128)::INT AS n_positions,
        unnest(range((SELECT max(len(vector)) FROM word_vectors))) AS dim
    FROM docs
)
SELECT passage_id, n_positions,
    list((coalesce(total, 0) + (128 - n_positions) * padding) / 128 ORDER BY dim) AS pooled_all,
    list(coalesce(total, 0) / nullif(n_positions, 0) ORDER BY dim) FILTER (n_positions > 0) AS pooled_masked
FROM inputs JOIN (SELECT dim, avg(x) AS padding FROM components GROUP BY dim) USING (dim)
LEFT JOIN sums USING (passage_id, dim) GROUP BY passage_id, n_positions
"""

ATTENTION_WEIGHTS = f"""
WITH {_ATTENTION_CTE}
SELECT passage_id, pos::INT AS pos, token,
    max(weight) FILTER (head = 0) AS weight_0, max(weight) FILTER (head = 1) AS weight_1,
    max(weight) FILTER (head = 2) AS weight_2, max(weight) FILTER (head = 3) AS weight_3
FROM weights GROUP BY ALL
"""

ATTENTION_POOLING = f"""
WITH {_ATTENTION_CTE}, {COMPONENTS_CTE},
outputs AS (
    SELECT passage_id, head, dim, count(*) AS n, sum(weight * x) AS x
    FROM weights JOIN components USING (token) GROUP BY ALL
)
SELECT passage_id, coalesce(max(n), 0)::INT AS known_tokens,
    list(x ORDER BY head, dim) FILTER (dim IS NOT NULL) AS pooled
FROM passages LEFT JOIN outputs USING (passage_id) GROUP BY passage_id
"""

SKIPGRAM_LOSS = f"""
WITH {TOKENS_CTE}, {_INDEXED_WORDS_CTE},
known AS (
    SELECT passage_id, number, size, row_number() OVER (PARTITION BY passage_id ORDER BY pos) AS place
    FROM tokens JOIN words USING (token)
),
samples AS (
    SELECT passage_id, target, unnest([-1, 1, 1]) AS side,
        (number + unnest([0, 1, 2]) * (size // 3)) % size AS sample
    FROM (SELECT passage_id, number AS target, place + unnest([-2, -1, 1, 2]) AS place FROM known)
    JOIN known USING (passage_id, place)
),
misses AS (
    SELECT passage_id, side * list_dot_product(t.vector, s.vector) AS miss
    FROM samples JOIN words t ON t.number = target JOIN words s ON s.number = sample
)
SELECT passage_id, count(*) AS n_samples, avg(greatest(miss, 0) + ln(1 + exp(-abs(miss)))) AS loss
FROM misses GROUP BY passage_id
"""
