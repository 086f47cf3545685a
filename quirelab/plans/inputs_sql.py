"""SQL expressions and CTEs shared by the DuckDB queries of several jobs."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def pieces(text: str, separator: str) -> str:
    """Return SQL that splits ``text`` on the ``separator`` regex, strips each part and drops empty ones."""
    split_expr = f"regexp_split_to_array(coalesce({text}, ''), '{separator}')"
    return f"list_filter(list_transform({split_expr}, lambda p: {strip_whitespace('p')}), lambda p: p <> '')"


def _build_token_ctes(quantifier: str) -> str:
    return rf"""
docs AS (
    SELECT *, list_transform(
        regexp_extract_all(array_to_string(excerpt, ' '), '[\p{{L}}\p{{N}}_]{quantifier}'), lambda t: lower(t)
    ) AS words
    FROM passages
),
tokens AS (
    SELECT passage_id, source_run, topic, unnest(words) AS token, unnest(range(len(words))) AS pos FROM docs
),
frequencies AS (SELECT passage_id, source_run, token, count(*) AS term_count FROM tokens GROUP BY ALL),
stop_words AS (SELECT word AS token FROM lexicon WHERE is_stop)"""


# Both define docs, tokens, frequencies and stop_words. LONG_TOKENS_CTE drops single-character tokens.
TOKENS_CTE = _build_token_ctes("+")
LONG_TOKENS_CTE = _build_token_ctes("{2,}")

# Sort key that orders token groups by their first occurrence in the corpus.
FIRST_SEEN = "min(passage_id::HUGEINT * 4294967296 + pos)"

COMPONENTS_CTE = """
components AS (
    SELECT word AS token, unnest(range(len(vector))) AS dim, unnest(vector)::DOUBLE AS x FROM word_vectors
)"""

# Requires TOKENS_CTE and COMPONENTS_CTE. Excludes passages with no in-vocabulary tokens.
MEAN_VECTORS_CTE = """
mean_vectors AS (
    SELECT passage_id, any_value(n) AS known_tokens, list(x ORDER BY dim) AS vector
    FROM (
        SELECT passage_id, dim, sum(term_count) AS n, sum(term_count * x) / sum(term_count) AS x
        FROM frequencies JOIN components USING (token) GROUP BY passage_id, dim
    )
    GROUP BY passage_id
)"""


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two lists of doubles, or 0 if either is a zero vector."""
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"CASE WHEN {norm_product} = 0 THEN 0 ELSE list_dot_product({left}, {right}) / ({norm_product}) END"
