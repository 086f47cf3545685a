"""Learned embeddings recover ground-truth subjects; encoders, matrices and neighbours match reference results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from quirelab.functions.batches import softmax, normalise_rows
from quirelab.operators import embeddings
from quirelab.plans import vectors
from quirelab.plans.inputs import read_documents
from quirelab.sources.tables import read_table
from quirelab.sources.vector_files import read_word_vectors
from tests.compare import assert_same_rows
from tests.libraries import SUBJECTS, make_passage, get_sample_tables_dir, write_tables


def cosine_gap(matrix, groups):
    """Return the mean within-group cosine similarity minus the mean between-group similarity."""
    similarities = normalise_rows(matrix) @ normalise_rows(matrix).T
    same_group = np.asarray(groups)[:, None] == np.asarray(groups)
    return (
        similarities[same_group & ~np.eye(len(same_group), dtype=bool)].mean()
        - similarities[~same_group].mean()
    )


def subject_gap(vectors_df):
    words = vectors_df.toPandas().assign(
        family=lambda pdf: pdf["token"].str.rstrip("0123456789")
    )
    assert len(words) == 225 and np.abs(np.stack(words["vector"])).max(axis=1).min() > 0
    subject_words = words[words["family"].isin(SUBJECTS)]
    return cosine_gap(np.stack(subject_words["vector"]), subject_words["family"])


def test_word_vectors_cluster_by_subject_and_are_exported(spark, planted, tmp_path):
    trained_df = vectors.word_vector_training(spark, planted, str(tmp_path))
    assert subject_gap(trained_df) > 0.1
    exported_df = read_word_vectors(spark, f"{tmp_path}/vectors_text").toDF(
        "token", "vector"
    )
    assert_same_rows(exported_df.toArrow(), trained_df.drop("occurrences").toArrow())


def test_token_vectors_preserve_order_and_report_max_sequence_length(
    spark, tiny, tmp_path
):
    rows = sorted(vectors.passage_token_vectors(spark, tiny, str(tmp_path)).collect())
    assert [rows[0], rows[2]] == [
        (1, 4, ["a", "bb", "bb"], [[1, 0], [0, 3], [0, 3]]),
        (3, 0, [], []),
    ]
    assert spark.read.parquet(f"{tmp_path}/longest_sequence").collect() == [(300,)]


def test_document_vectors_cluster_by_subject(spark, planted):
    passages_pdf = (
        vectors.document_vectors(spark, planted)
        .join(read_table(spark, planted, "passages"), "passage_id")
        .toPandas()
    )
    matrix = np.stack(passages_pdf["vector"])
    assert cosine_gap(matrix - matrix.mean(axis=0), passages_pdf["topic"]) > 0.3
    assert matrix[passages_pdf["n_tokens"] == 0].tolist() == [[0] * 50]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    passages = [
        make_passage(1, "a bb", "zz,", "BB"),
        make_passage(2, "a " * 128, "bb " * 172),
        make_passage(3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        passages=passages,
        word_vectors=[("a", [1, 0]), ("bb", [0, 3])],
    )


def test_custom_encoder_receives_batched_windows(spark, tiny):
    def load_encoder():
        def encode(windows, length):
            assert len(windows) <= 2
            return np.array(
                [
                    [[len(token)] for token in window] + [[9]] * (length - len(window))
                    for window in windows
                ]
            )

        return encode

    assert sorted(
        vectors.pooled_token_states(spark, tiny, load_encoder, batch_size=2).collect()
    ) == [
        (1, 4, [(7 + 124 * 9) / 128], [7 / 4]),
        (2, 128, [1], [1]),
        (3, 0, [9], None),
    ]
    encoded_df = vectors.pretrained_encoder_vectors(
        spark, tiny, load_encoder=load_encoder, batch_size=2
    )
    assert sorted(encoded_df.collect()) == [
        (1, 5, [8 / 5]),
        (2, 300, [(128 + 2 * 172) / 300]),
        (3, 0, None),
    ]


def test_pretrained_encoder_matches_unbatched_reference(spark):
    data_dir = get_sample_tables_dir("sf0.001")
    names = "tokens", "positions", "layers"
    tables = {
        name: pq.read_table(data_dir / f"encoder_{name}.parquet").to_pandas()
        for name in names
    }
    token_embeddings = dict(tables["tokens"][["token", "vector"]].to_numpy())
    position_embeddings = np.stack(tables["positions"].sort_values("pos")["vector"])

    def encode(tokens):
        states = np.stack(
            [
                token_embeddings.get(token, token_embeddings["[UNK]"])
                for token in ["[CLS]", *tokens, "[SEP]"]
            ]
        ).astype(float)
        states += position_embeddings[: len(states)]
        for _, layer in tables["layers"].sort_values("layer_no").iterrows():
            query, key, value, ffn_in, ffn_out = (
                layer[name].reshape(32, 32) for name in ("wq", "wk", "wv", "w1", "w2")
            )
            states += (
                softmax(states @ query @ (states @ key).T / np.sqrt(32))
                @ states
                @ value
            )
            states = (states - states.mean(axis=1)[:, None]) / np.sqrt(
                states.var(axis=1) + 1e-5
            )[:, None]
            states += (states @ ffn_in).clip(0) @ ffn_out
            states = (states - states.mean(axis=1)[:, None]) / np.sqrt(
                states.var(axis=1) + 1e-5
            )[:, None]
        return states[1:-1]

    actual = {
        row.passage_id: row.vector
        for row in vectors.pretrained_encoder_vectors(spark, str(data_dir)).collect()
    }
    for passage_id, tokens in read_documents(
        spark, str(data_dir), mode="words_and_symbols"
    ).collect():
        window_states = [
            encode(tokens[start : start + 126]) for start in range(0, len(tokens), 126)
        ]
        assert actual[passage_id] == (
            pytest.approx(np.vstack(window_states).mean(axis=0), abs=1e-4)
            if tokens
            else None
        )


def test_attention_pooling_is_numerically_stable_with_large_head_weights(spark, tiny):
    pooled = (
        vectors.attention_pooling(spark, tiny, heads=[[9000, 0], [0, 0]])
        .where("passage_id = 1")
        .first()
        .pooled
    )
    assert pooled == pytest.approx([1, 0, 1 / 3, 2])


def test_passage_matrices_can_be_built_from_stored_line_vectors(spark, tiny, tmp_path):
    lines_df = vectors.line_vectors(spark, tiny, str(tmp_path))
    assembled_df = vectors.passage_matrices(
        spark, "unused", line_vectors_path=f"{tmp_path}/line_vectors"
    )
    assert_same_rows(
        assembled_df.toArrow(), vectors.passage_matrices(spark, tiny).toArrow()
    )
    assert assembled_df.where("passage_id = 1").first().matrix == [
        [0.5, 1.5],
        [0, 3],
        *[[0, 0]] * 48,
    ]

    direct_df = embeddings.passage_matrices(
        read_table(spark, tiny, "passages"), read_table(spark, tiny, "word_vectors"), 1
    )
    for undersized_df in (
        direct_df,
        embeddings.assemble_passage_matrices(lines_df, rows=1),
    ):
        with pytest.raises(Exception, match="more than 1 line vectors"):
            undersized_df.collect()


def test_approximate_neighbours_have_high_recall(spark, library):
    vectors_pdf = pq.read_table(f"{library}/word_vectors.parquet").to_pandas()
    vectors_pdf = vectors_pdf[vectors_pdf["vector"].map(np.any)].reset_index()
    unit_vectors = normalise_rows(np.stack(vectors_pdf["vector"]))
    word_index = dict(zip(vectors_pdf["word"], vectors_pdf.index))
    actual = (
        vectors.word_neighbours_approx(spark, library)
        .toPandas()
        .sort_values(["word", "place"])
    )
    assert actual["place"].tolist() == list(range(1, 11)) * len(vectors_pdf)
    assert (
        not actual.duplicated(["word", "neighbour"]).any()
        and (actual["word"] != actual["neighbour"]).all()
    )

    word_ids = actual["word"].map(word_index).to_numpy()
    neighbour_ids = actual["neighbour"].map(word_index).to_numpy()
    np.testing.assert_allclose(
        actual["similarity"],
        np.vecdot(unit_vectors[word_ids], unit_vectors[neighbour_ids]),
        atol=1e-12,
    )
    top10_thresholds = np.concatenate(
        [
            np.partition(chunk @ unit_vectors.T, -11)[:, -11]
            for chunk in np.array_split(unit_vectors, 20)
        ]
    )
    assert (actual["similarity"] >= top10_thresholds[word_ids] - 1e-9).mean() > 0.92
