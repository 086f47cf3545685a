"""DuckDB reference queries for the evaluation jobs that compute exact results."""

from quirelab.plans.inputs_sql import (
    COMPONENTS_CTE,
    MEAN_VECTORS_CTE,
    WHITESPACE_CHARS,
    TOKENS_CTE,
    cosine,
)

_ARGMAX_LOGIT = "(list_position(logits, list_max(logits)) - 1)::INT"

_CLASSIFIED_CTE = f"""
classified AS (
    SELECT DISTINCT *, {_ARGMAX_LOGIT} AS predicted FROM model_scores
    WHERE task = 'multiclass' AND y_true >= 0 AND y_true < len(logits)
)"""

_CONTINGENCY_CTE = f"""
cells AS (
    SELECT run_name, y_true, {_ARGMAX_LOGIT} AS cluster_no, count(DISTINCT passage_id) AS n_rows
    FROM model_scores WHERE task = 'clustering' AND y_true IS NOT NULL AND len(logits) > 0 GROUP BY ALL
),
classes AS (SELECT run_name, y_true, sum(n_rows)::BIGINT AS class_rows FROM cells GROUP BY ALL),
clusters AS (SELECT run_name, cluster_no, sum(n_rows)::BIGINT AS cluster_rows FROM cells GROUP BY ALL)"""

_BINARY_SCORES_CTE = """
scored AS (
    SELECT DISTINCT * FROM model_scores WHERE task = 'binary' AND y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1
)"""

CLASSIFICATION_METRICS = f"""
WITH {_CLASSIFIED_CTE},
claims AS (SELECT run_name, split, predicted AS y_true, count(*) AS claimed FROM classified GROUP BY ALL),
classes AS (
    SELECT run_name, split, y_true, count(*) AS actual, count(*) FILTER (predicted = y_true) AS hits,
        coalesce(any_value(claimed), 0) AS claimed,
        sum(top + ln(list_sum(list_transform(logits, lambda x: exp(x - top)))) - logits[y_true + 1]) AS loss
    FROM (SELECT *, list_max(logits)::DOUBLE AS top FROM classified)
    LEFT JOIN claims USING (run_name, split, y_true) GROUP BY ALL
),
runs AS (
    SELECT run_name, split, sum(actual)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
        sum(actual * 2 * hits / (actual + claimed)) / n_rows AS weighted_f1,
        sum(actual * claimed) / n_rows / n_rows AS chance, sum(loss) / n_rows AS cross_entropy
    FROM classes GROUP BY run_name, split
)
SELECT run_name, split, n_rows, accuracy, weighted_f1, (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
    cross_entropy
FROM runs
"""

CLUSTER_CROSSTAB = f"""
WITH {_CONTINGENCY_CTE}
SELECT run_name, y_true, cluster_no, n_rows, class_rows, cluster_rows
FROM classes JOIN clusters USING (run_name) LEFT JOIN cells USING (run_name, y_true, cluster_no)
"""

CLUSTER_ALIGNMENT = f"""
WITH {_CONTINGENCY_CTE},
names AS (
    SELECT 'claimed' AS way, run_name, cluster_no, min(y_true) AS y_true
    FROM (
        SELECT run_name, y_true, first(cluster_no ORDER BY n_rows DESC, cluster_no) AS cluster_no
        FROM cells GROUP BY ALL
    )
    GROUP BY ALL
    UNION ALL
    SELECT 'majority', run_name, cluster_no, first(y_true ORDER BY n_rows DESC, y_true)
    FROM cells GROUP BY ALL
),
kappas AS (
    SELECT way, run_name, (sum(n_rows) * n - sum(class_rows * cluster_rows))
        / nullif(n * n - sum(class_rows * cluster_rows), 0) AS kappa
    FROM names JOIN cells USING (run_name, cluster_no, y_true) JOIN classes USING (run_name, y_true)
    JOIN clusters USING (run_name, cluster_no)
    JOIN (SELECT run_name, sum(n_rows) AS n FROM cells GROUP BY ALL) USING (run_name)
    GROUP BY way, run_name, n
)
SELECT run_name, cluster_no, cluster_rows AS n_rows,
    coalesce(max(y_true) FILTER (way = 'claimed'), -1) AS claimed_class,
    max(y_true) FILTER (way = 'majority') AS majority_class,
    max(kappa) FILTER (way = 'claimed') AS claimed_kappa,
    max(kappa) FILTER (way = 'majority') AS majority_kappa
FROM clusters JOIN kappas USING (run_name) LEFT JOIN names USING (way, run_name, cluster_no) GROUP BY ALL
"""

BEST_THRESHOLDS = f"""
WITH {_BINARY_SCORES_CTE},
outcomes AS (
    SELECT run_name, split, step_no, step_no / 100 AS threshold,
        count(*) FILTER (y_prob >= step_no / 100 AND y_true = 1) AS true_pos,
        count(*) FILTER (y_prob >= step_no / 100 AND y_true = 0) AS false_pos,
        count(*) FILTER (y_prob < step_no / 100 AND y_true = 1) AS false_neg
    FROM (SELECT *, unnest(range(101))::INT AS step_no FROM scored) GROUP BY run_name, split, step_no
)
SELECT *, true_pos / greatest(true_pos + false_pos, 1) AS precision_value,
    true_pos / greatest(true_pos + false_neg, 1) AS recall_value,
    5 * true_pos / greatest(5 * true_pos + 4 * false_neg + false_pos, 1) AS f2
FROM outcomes QUALIFY f2 = max(f2) OVER (PARTITION BY run_name, split)
"""

PRECISION_RECALL_AREA = f"""
WITH {_BINARY_SCORES_CTE},
points AS (
    SELECT run_name, split, y_prob AS threshold,
        sum(sum(y_true)) OVER falling / sum(count(*)) OVER falling AS precision_value,
        sum(sum(y_true)) OVER falling
            / nullif(sum(sum(y_true)) OVER (PARTITION BY run_name, split), 0) AS recall_value
    FROM scored GROUP BY run_name, split, y_prob
    WINDOW falling AS (PARTITION BY run_name, split ORDER BY y_prob DESC)
),
strips AS (
    SELECT *, (recall_value - lag(recall_value, 1, 0) OVER falling)
        * (precision_value + lag(precision_value, 1, 1) OVER falling) / 2 AS strip
    FROM points WHERE recall_value IS NOT NULL
    WINDOW falling AS (PARTITION BY run_name, split ORDER BY threshold DESC)
)
SELECT * EXCLUDE (strip), sum(strip) OVER (PARTITION BY run_name, split) AS area FROM strips
"""

CALIBRATION_TABLE = f"""
WITH {_BINARY_SCORES_CTE}
SELECT run_name, split, len(list_filter(range(1, 10), lambda edge: y_prob > edge / 10))::INT AS bin_no,
    count(*) AS n_rows, avg(y_prob) AS mean_prob, avg(y_true) AS positive_rate
FROM scored GROUP BY ALL
"""

ERROR_CENTROID_SIMILARITY = f"""
WITH {TOKENS_CTE}, {COMPONENTS_CTE}, {MEAN_VECTORS_CTE}, {_CLASSIFIED_CTE},
points AS (SELECT * FROM classified JOIN mean_vectors USING (passage_id)),
centroids AS (
    SELECT run_name, y_true, list(x ORDER BY dim) AS centroid
    FROM (
        SELECT run_name, y_true, dim, avg(x) AS x
        FROM (SELECT *, unnest(range(len(vector))) AS dim, unnest(vector) AS x FROM points) GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT p.run_name, passage_id, p.y_true, predicted, {cosine("vector", "own.centroid")} AS true_similarity,
    if(predicted = p.y_true, NULL, {cosine("vector", "other.centroid")}) AS predicted_similarity
FROM points p JOIN centroids own USING (run_name, y_true)
LEFT JOIN centroids other ON other.run_name = p.run_name AND other.y_true = predicted
"""

ERROR_WORD_CONTRAST = f"""
WITH {_CLASSIFIED_CTE},
words AS (
    SELECT run_name, passage_id, y_true, predicted, unnest(pieces) AS word, unnest(range(len(pieces))) AS pos
    FROM classified JOIN (
        SELECT passage_id, regexp_extract_all(array_to_string(excerpt, ' '), '[^{WHITESPACE_CHARS}]+') AS pieces
        FROM passages
    ) USING (passage_id)
),
top AS (
    SELECT run_name, passage_id,
        row_number() OVER (PARTITION BY run_name, passage_id ORDER BY count(*) DESC, min(pos))::INT AS place,
        y_true, predicted, word, count(*)::INT AS passage_count
    FROM words WHERE predicted <> y_true GROUP BY run_name, passage_id, y_true, predicted, word
    QUALIFY place <= 10
),
in_true AS (SELECT run_name, y_true, word, count(*) AS true_count FROM words GROUP BY ALL),
in_predicted AS (SELECT run_name, y_true AS predicted, word, true_count AS n FROM in_true)
SELECT top.*, true_count, coalesce(n, 0) AS predicted_count, true_count - coalesce(n, 0) AS difference
FROM top JOIN in_true USING (run_name, y_true, word) LEFT JOIN in_predicted USING (run_name, predicted, word)
"""
