"""DuckDB SQL for the summary of a resumed sampling run."""

from quirelab.plans.books_sql import BOOK_BODIES, BOOK_CHUNKS
from quirelab.plans.catalog_sql import SEEDS_CTE

# Every seed work with the author its passages are attributed to, if any.
SEEDS_WITH_AUTHORS = f"""
WITH {SEEDS_CTE},
qualified AS (
    SELECT author_name AS author, author_id
    FROM authors JOIN book_authors USING (author_id) JOIN books USING (book_id)
    WHERE 'WK' || public_id IN (SELECT work_id FROM seeds)
    GROUP BY author_name, author_id HAVING count(DISTINCT book_id) >= 5
    QUALIFY row_number() OVER (PARTITION BY author_name ORDER BY count(DISTINCT book_id), author_id) = 1
)
SELECT * FROM seeds LEFT JOIN qualified USING (author)
"""

PASSAGE_DATASET_RESUME = f"""
WITH works AS (
    SELECT work_id, coalesce(earlier, 0) AS earlier_rows, n_chunks,
        CASE WHEN earlier > 0 THEN 'done' WHEN author_id IS NULL THEN 'no_author'
            WHEN body IS NULL THEN 'no_book' WHEN n_chunks IS NULL THEN 'too_short' ELSE 'sampled'
        END AS status
    FROM ({SEEDS_WITH_AUTHORS})
    LEFT JOIN (
        SELECT work_id, count(*) AS earlier FROM passages WHERE source_run = 'main' GROUP BY ALL
    ) USING (work_id)
    LEFT JOIN ({BOOK_BODIES}) USING (work_id)
    LEFT JOIN (SELECT work_id, count(*) AS n_chunks FROM ({BOOK_CHUNKS}) GROUP BY ALL) USING (work_id)
)
SELECT work_id, status, earlier_rows, if(status = 'sampled', least(n_chunks, 30), 0) AS added_rows,
    earlier_rows + added_rows AS stored_rows
FROM works
"""
