"""Reference DuckDB queries for the book jobs."""

from quirelab.plans.inputs_sql import WHITESPACE_CHARS, pieces, strip_whitespace

_BODIES_CTE = r"""
newest AS (
    SELECT replace(file_name, '_text.txt', '') AS work_id, fetched_at, raw_bytes IS NULL AS is_missing,
        regexp_split_to_array(
            regexp_replace(try(decode(raw_bytes)), '^\x{feff}', ''), '\r\n|[\n-\r\x{85}\x{2028}\x{2029}]'
        ) AS lines
    FROM book_files WHERE regexp_full_match(file_name, 'WK[0-9]+_text\.txt')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC) = 1
),
headless AS (
    SELECT * REPLACE (lines[coalesce(marker, 0) + 1:] AS lines)
    FROM (
        SELECT *, list_position(list_transform(lines, lambda l: l ^@ '*** START OF'), true) AS marker
        FROM newest
    )
),
texts AS (
    SELECT *, trim(array_to_string(lines[:coalesce(stop - 1, len(lines))], chr(10)), e' \t\n') AS body
    FROM (
        SELECT *, list_position(list_transform(lines, lambda l: l ^@ '*** END OF'), true) AS stop
        FROM headless
    )
),
bodies AS (
    SELECT work_id, fetched_at,
        CASE WHEN is_missing THEN 'missing' WHEN lines IS NULL THEN 'invalid'
            WHEN body = '' THEN 'empty' ELSE 'ok' END AS status,
        if(body = '', 0, len(string_split(body, chr(10))))::INT AS n_lines, body
    FROM texts
)"""

BOOK_BODIES = f"WITH {_BODIES_CTE} SELECT * FROM bodies"

BOOK_CHUNKS = f"""
WITH {_BODIES_CTE},
lines AS (
    SELECT work_id, n_lines AS n, 9 * n_lines // 10 - n_lines // 10 AS m,
        unnest(string_split(body, chr(10))) AS line, unnest(range(n_lines)) AS line_no
    FROM bodies WHERE status = 'ok'
),
chunks AS (
    SELECT work_id, n - m AS trimmed, ((line_no - n // 10) // 50)::INT AS chunk_no,
        min(line_no)::INT AS start_line, list(line ORDER BY line_no) AS excerpt
    FROM lines WHERE line_no >= n // 10 AND line_no < 9 * n // 10 GROUP BY ALL HAVING count(*) = 50
)
SELECT work_id, chunk_no, work_id || '_' || (50 * chunk_no + trimmed) AS passage_key, start_line,
    50 * chunk_no + trimmed AS text_lines, excerpt
FROM chunks
"""

BOOK_SENTENCES = rf"""
WITH {_BODIES_CTE},
kept AS (
    SELECT work_id, replace(body, chr(10), ' ')[length(body) // 10 + 1 : 9 * length(body) // 10] AS text
    FROM bodies WHERE status = 'ok'
),
cut AS (SELECT work_id, regexp_replace(text, '([.!?])[{WHITESPACE_CHARS}]', '\1' || chr(10), 'g') AS text FROM kept)
SELECT work_id, unnest(range(1, len(sentences) + 1))::INT AS sentence_no, unnest(sentences) AS sentence
FROM (SELECT work_id, {pieces("text", chr(10))} AS sentences FROM cut)
"""

_WORD_PATTERN = r"[\p{L}\p{N}_]+(?:\.[\p{L}\p{N}_]+)*"
_GAP_PATTERN = rf"""["''”’)\]]*[{WHITESPACE_CHARS}]+"""

LEARNED_SENTENCES = rf"""
WITH {_BODIES_CTE},
kept AS (
    SELECT work_id, replace(body, chr(10), ' ')[length(body) // 10 + 1 : 9 * length(body) // 10] AS text
    FROM bodies WHERE status = 'ok'
),
words AS (
    SELECT lower(rtrim(spelt, '.')) AS word, count(*)::DOUBLE AS n, count(*) FILTER (spelt LIKE '%.') AS a, n - a AS b,
        sum(n) OVER () AS total, sum(a) OVER () / total AS p, length(replace(word, '.', '')) AS size
    FROM (SELECT unnest(regexp_extract_all(text, '{_WORD_PATTERN}\.?')) AS spelt FROM kept) GROUP BY word
),
abbreviations AS (
    SELECT word FROM words
    WHERE regexp_matches(word, '\p{{L}}') AND CASE WHEN a > 0 AND p < 1 THEN 0.3 <=
        2 * (a * ln(0.99 / p) + b * ln(0.01 / (1 - p))) * (length(word) - size + 1) * exp(-size - b * ln(size)) END
),
pieces AS (
    SELECT *, nullif(regexp_extract(piece, '{_WORD_PATTERN}'), '') AS opening,
        lower(regexp_extract(piece, '({_WORD_PATTERN})\.{_GAP_PATTERN}$', 1)) IN (FROM abbreviations) AS doubtful
    FROM (
        SELECT work_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS piece_no
        FROM (FROM kept SELECT *, split(regexp_replace(text, '[.!?]{_GAP_PATTERN}', '\0' || chr(10), 'g'), chr(10)) AS cut)
    )
),
gaps AS (
    SELECT *, lag(doubtful) OVER book AS after_doubt,
        first(opening IGNORE NULLS) OVER (book ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_word
    FROM pieces WINDOW book AS (PARTITION BY work_id ORDER BY piece_no)
),
firsts AS (
    SELECT lower(opening) AS word, count(*) AS k, sum(k) OVER () AS m
    FROM gaps WHERE NOT after_doubt AND opening IS NOT NULL GROUP BY word
),
starters AS (
    SELECT word FROM (
        SELECT word, total, unnest([k, n - k, m - k, total - n - m + k]) AS seen,
            unnest([n * m, n * (total - m), (total - n) * m, (total - n) * (total - m)]) AS margins
        FROM firsts JOIN words USING (word) WHERE k * total > n * m
    )
    WHERE seen > 0 GROUP BY word HAVING 2 * sum(seen * ln(seen * total / margins)) >= 30
),
numbered AS (
    SELECT *, count(*) FILTER (
        NOT after_doubt OR regexp_matches(next_word, '^\p{{Lu}}') AND lower(next_word) IN (FROM starters)
    ) OVER (PARTITION BY work_id ORDER BY piece_no) AS cuts
    FROM gaps
)
SELECT work_id, (cuts + 1)::INT AS sentence_no, {strip_whitespace("string_agg(piece, '' ORDER BY piece_no)")} AS sentence
FROM numbered GROUP BY work_id, cuts HAVING length(sentence) > 0
"""
