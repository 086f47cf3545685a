"""DuckDB reference queries for the dataset jobs that do not use random sampling."""

from quirelab.plans.catalog_sql import FEED_TEXTS_CTE, SEEDS_CTE
from quirelab.plans.inputs_sql import pieces

PASSAGE_CLEANING = f"""
WITH {SEEDS_CTE}
SELECT passage_id, p.work_id || '_' || text_lines AS passage_key, p.work_id, author_id, p.title,
    if(s.work_id IS NULL, p.birth_year, s.birth_year) AS birth_year,
    if(s.work_id IS NULL, p.death_year, s.death_year) AS death_year,
    if(s.work_id IS NULL, p.downloads, s.downloads) AS downloads,
    if(s.work_id IS NULL, topic, sub_a) AS topic,
    if(s.work_id IS NULL, second_topic, sub_b) AS second_topic,
    s.work_id IS NOT NULL AS repaired
FROM passages p LEFT JOIN seeds s ON s.work_id = if(p.birth_year IS NULL, p.work_id, NULL)
WHERE source_run = 'main'
"""

SUBJECT_LABELLED_PASSAGES = f"""
WITH {FEED_TEXTS_CTE},
headings AS (SELECT unnest({pieces("subjects", ";")}) AS heading FROM (SELECT DISTINCT subjects FROM feed)),
targets AS (
    SELECT term FROM (SELECT unnest({pieces("heading", " -- ")}) AS term FROM headings)
    GROUP BY term ORDER BY count(*) DESC, term LIMIT 10
),
termed AS (
    SELECT passage_id, work_id, {pieces("subjects", ";|--")} AS subject_terms
    FROM passages LEFT JOIN feed ON work_id = 'WK' || public_id
)
SELECT *,
    coalesce(list_min(list_intersect(subject_terms, (SELECT list(term) FROM targets))), 'Other') AS subject,
    if(len(subject_terms) > 0, split_part(subject_terms[1], ',', 1), NULL) AS first_subject
FROM termed
"""
