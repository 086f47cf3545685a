"""TF-IDF shuffles terms in batches rather than as individual rows."""

from quirelab.operators.terms import tfidf
from tests.test_footprint import texts


def test_tfidf_plan_has_no_explode_or_window(spark, large_tables):
    weights_df = tfidf(texts(spark, 50, 10, 5), (1, 2))
    plan = weights_df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Generate" not in plan
    assert (
        weights_df.count() == 50 * 19
        and weights_df.filter("n_documents = 2").count() == 49 * 2 * 9
    )
