"""Training a model too large to broadcast uses few shuffles and matches pass-by-pass training."""

import numpy as np

from quirelab.models import term_rows
from quirelab.models.term_rows import TermBlocks, TermMatrix


def test_partitioned_training_matches_broadcast_training(spark, request, monkeypatch):
    monkeypatch.setattr(term_rows, "IDS_PER_BLOCK", 100)
    # No document has a term in the model's second panel (term ID range), and the last panel is partially filled.
    ids_expr = "if(id = 5, array(), array(int(2 * id), 3, int(4096 + id % 7)))"
    term_blocks = TermBlocks(
        spark.range(1000).selectExpr("id", f"{ids_expr} as ids"), ["id"], 3000, 2
    )
    weights_df = spark.range(5000).selectExpr(
        "int(id) as term_id", "array(sin(id), 1 / (id + 1)) as vector"
    )

    def process_block(block, ids, rows):
        return np.round(rows * 8) + np.bincount(ids.values)[:, None], np.array(
            [len(ids)]
        )

    def train_model():
        steps = [(process_block, 0), (process_block, 1), (process_block, 0)]
        model, summaries = term_blocks.train(
            TermMatrix.of(weights_df, 5000, 2),
            steps,
            lambda rows, sums: rows - sums / 64,
        )
        return sorted(model.table().collect()), np.ravel(summaries).tolist()

    expected = train_model()
    request.getfixturevalue("large_tables")
    assert train_model() == expected and sum(expected[1][:2]) == 1000
