"""DuckDB SQL equivalents of the sequence jobs that use no random sampling."""

from quirelab.plans.inputs_sql import FIRST_SEEN, TOKENS_CTE

_ENCODED_CTE = f"""{TOKENS_CTE},
counts AS (SELECT token, count(*) AS occurrences, {FIRST_SEEN} AS first_seen FROM tokens GROUP BY token),
words AS (
    SELECT token, (row_number() OVER (ORDER BY first_seen) - 1)::INT AS token_id, occurrences
    FROM counts WHERE occurrences >= 5
    UNION ALL
    SELECT '<UNK>', (count(*) FILTER (occurrences >= 5))::INT,
        coalesce(sum(occurrences) FILTER (occurrences < 5), 0)::BIGINT
    FROM counts
),
encoded AS (
    SELECT passage_id, pos, words.token, token_id
    FROM tokens JOIN counts USING (token)
    JOIN words ON words.token = if(counts.occurrences >= 5, tokens.token, '<UNK>')
)"""

VOCABULARY = f"""
WITH {_ENCODED_CTE}
SELECT token, token_id, occurrences, (sqrt(occurrences / t) + 1) * t / greatest(occurrences, 1) AS keep_prob,
    pow(occurrences, 0.75) / nullif(sum(pow(occurrences, 0.75)) OVER (), 0) AS noise_prob
FROM (SELECT *, nullif(sum(occurrences) OVER (), 0) / 1000 AS t FROM words)
"""

CONTEXT_PAIRS = f"""
WITH {_ENCODED_CTE},
targets AS (
    SELECT passage_id, token AS target, pos + unnest(if(length = 1, [0], [-2, -1, 1, 2])) AS pos
    FROM (SELECT *, count(*) OVER (PARTITION BY passage_id) AS length FROM encoded) WHERE token <> '<UNK>'
)
SELECT target, token AS context, count(*) AS pair_count
FROM targets JOIN encoded USING (passage_id, pos) GROUP BY ALL
"""

MODEL_INPUTS = f"""
WITH {_ENCODED_CTE},
lists AS (
    SELECT passage_id, count(pos)::INT AS n_tokens,
        coalesce(list(token_id + 3 ORDER BY pos) FILTER (pos IS NOT NULL), []) AS ids,
        coalesce(string_agg(token, ' ' ORDER BY pos) FILTER (pos < 127), '') AS decoded
    FROM passages LEFT JOIN encoded USING (passage_id) GROUP BY passage_id
)
SELECT passage_id, n_tokens, list_resize([1] || ids || [2], 128, 0) AS input_ids,
    list_transform(range(128), lambda i: (i < n_tokens + 2)::INT) AS attention_mask, decoded
FROM lists
"""

LANGUAGE_MODEL_BLOCKS = f"""
WITH {_ENCODED_CTE},
laid AS (
    SELECT *, row_number() OVER (ORDER BY passage_id, pos) - 1 AS place, count(*) OVER () // 2 AS half
    FROM encoded
)
SELECT if(place < half, 'train', 'val') AS split, if(place < half, place, place - half) // 128 AS block_no,
    min(passage_id) AS first_passage_id, list(token_id ORDER BY place) AS input_ids
FROM laid GROUP BY ALL HAVING count(*) = 128
"""
