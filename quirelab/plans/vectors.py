"""Jobs that train, export and search word vectors, and use them to embed lines and passages."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelab.functions.draws import DEFAULT_SEED
from quirelab.models import neighbours, word_vectors
from quirelab.models.paragraph_vectors import ParagraphModel, learn_paragraph_vectors
from quirelab.operators import attention, embeddings, encoders, vector_loss
from quirelab.operators.corpus import tokenize_passages, tokenize_lines
from quirelab.operators.joins import hint_shuffle_join
from quirelab.operators.lookup import map_with_entries
from quirelab.operators.vocabulary import SEQUENCE_LENGTH
from quirelab.plans.inputs import filter_by_run, read_documents
from quirelab.session import find_latest_run_dir, resolve_output_dir, create_small_table
from quirelab.sources.stored import write_table
from quirelab.sources.tables import read_passages, read_table
from quirelab.sources.vector_files import read_word_vectors, write_word_vectors

__all__ = [
    "word_vector_training",
    "document_vectors",
    "paragraph_vector_inference",
    "word_vector_files",
    "similar_words",
    "word_neighbours_approx",
    "passage_mean_vectors",
    "passage_token_vectors",
    "line_vectors",
    "passage_matrices",
    "pooled_token_states",
    "pretrained_encoder_vectors",
    "attention_weights",
    "attention_pooling",
    "skipgram_loss",
]


def word_vector_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    width: int = word_vectors.WIDTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train skip-gram word vectors (50 dimensions by default) on the corpus.

    Writes ``model``, a table of the vocabulary with its vectors, and ``vectors_text``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "word-vectors")
    vectors = word_vectors.learn_word_vectors(
        read_documents(spark, data_dir), width, seed=seed
    )
    model = write_table(vectors, f"{out_dir}/model")
    write_word_vectors(
        model.withColumnRenamed("token", "word"), f"{out_dir}/vectors_text"
    )
    return model


def document_vectors(
    spark: SparkSession,
    data_dir: str,
    width: int = word_vectors.WIDTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train passage vectors (50 dimensions by default) that capture topic similarity, using only the corpus."""
    return word_vectors.learn_document_vectors(
        read_documents(spark, data_dir), width, seed
    )


def paragraph_vector_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    epochs: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train paragraph vectors on the dataset, then infer a vector for every passage from the saved token weights.

    ``trained_vector`` is null outside the dataset; both vectors are null for passages with no in-vocabulary tokens.
    Writes ``model``, ``trained`` and ``losses``. Pass the ``model_dir`` of a previous run to skip training.
    """
    if model_dir is None:
        model_dir = resolve_output_dir(spark, out_dir, "paragraph-vectors")
        dataset = tokenize_passages(filter_by_run(read_passages(spark, data_dir)))
        model, trained, losses = learn_paragraph_vectors(
            dataset, passes=epochs, seed=seed
        )
        write_table(trained, f"{model_dir}/trained")
        write_table(
            create_small_table(
                spark, enumerate(losses, 1), "pass_no int, train_loss double"
            ),
            f"{model_dir}/losses",
        )
        model.save(f"{model_dir}/model")
    run_dir = find_latest_run_dir(spark, model_dir, "model")
    inferred = ParagraphModel.load(spark, f"{run_dir}/model").infer(
        read_documents(spark, data_dir)
    )
    trained = hint_shuffle_join(
        spark.read.parquet(f"{run_dir}/trained").withColumnRenamed(
            "vector", "trained_vector"
        )
    )
    joined = inferred.join(trained, "passage_id", "left")
    return joined.select(
        "passage_id",
        "n_known",
        "trained_vector",
        F.col("vector").alias("inferred_vector"),
    )


def word_vector_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, header: bool = True
) -> DataFrame:
    """Export the pretrained vectors in word2vec text format and read them back.

    Writes ``vectors_text``.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'vector-files')}/vectors_text"
    write_word_vectors(read_table(spark, data_dir, "word_vectors"), path, header)
    return read_word_vectors(spark, path)


def similar_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each lexicon word by cosine similarity."""
    vectors = read_table(spark, data_dir, "word_vectors")
    queries = vectors.join(read_table(spark, data_dir, "lexicon"), "word", "left_semi")
    return neighbours.nearest_words(queries, vectors, k)


def word_neighbours_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    recall: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each vocabulary word, trading some recall for speed."""
    return neighbours.approximate_neighbours(
        read_table(spark, data_dir, "word_vectors"), k, recall, seed
    )


def passage_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each passage as the mean of its pretrained word vectors, or a zero vector if it has none."""
    return embeddings.mean_vectors(
        read_documents(spark, data_dir), read_table(spark, data_dir, "word_vectors")
    )


def passage_token_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each passage to a sequence of in-vocabulary word vectors for word-level sequence models.

    Sequences are not truncated or padded. Writes ``longest_sequence``, the length a model would need to pad to.
    """
    documents = read_documents(spark, data_dir)
    vectors = read_table(spark, data_dir, "word_vectors")
    lengths = map_with_entries(
        documents,
        vectors.select("word"),
        lambda _, ids, __: [ids.keep(ids.values >= 0).lengths],
        "length int",
    )
    max_length_df = lengths.agg(F.zeroifnull(F.max("length")).alias("length"))
    write_table(
        max_length_df,
        f"{resolve_output_dir(spark, out_dir, 'token-vectors')}/longest_sequence",
    )
    return embeddings.token_vectors(documents, vectors)


def line_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed each line as the mean pretrained vector of its whitespace-separated words, or null if none has a vector.

    Writes ``line_vectors``.
    """
    lines = tokenize_lines(read_passages(spark, data_dir))
    means = embeddings.mean_vectors(
        lines, read_table(spark, data_dir, "word_vectors"), null_if_unknown=True
    )
    result = means.select(
        "passage_id", "line_no", F.col("known_tokens").alias("known_words"), "vector"
    )
    return write_table(
        result,
        f"{resolve_output_dir(spark, out_dir, 'line-vectors')}/line_vectors",
        compression="zstd",
    )


def passage_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    line_vectors_path: str | None = None,
) -> DataFrame:
    """Stack each passage's line vectors into a zero-padded 50 x 100 matrix for sequence models.

    Reads precomputed line vectors from ``line_vectors_path`` if given. Writes ``matrices``.
    """
    if line_vectors_path:
        matrices = embeddings.assemble_passage_matrices(
            spark.read.parquet(line_vectors_path)
        )
    else:
        passages = read_passages(spark, data_dir).select("passage_id", "excerpt")
        matrices = embeddings.passage_matrices(
            passages, read_table(spark, data_dir, "word_vectors")
        )
    return write_table(
        matrices,
        f"{resolve_output_dir(spark, out_dir, 'matrices')}/matrices",
        compression="zstd",
    )


def pooled_token_states(
    spark: SparkSession,
    data_dir: str,
    load_encoder: Callable[[], encoders.Encoder] | None = None,
    batch_size: int = encoders.BATCH_SIZE,
) -> DataFrame:
    """Pool an encoder's hidden states over one 128-position input per passage, with and without a padding mask.

    Comparing the two columns shows how much padding distorts short passages. Without ``load_encoder``, pretrained
    word vectors serve as the states. Use ``pretrained_encoder_vectors`` to encode passages without truncation.
    """
    inputs = read_documents(spark, data_dir).withColumn(
        "tokens", F.slice("tokens", 1, SEQUENCE_LENGTH)
    )
    if load_encoder:
        return encoders.pool_encoder_states(inputs, load_encoder, batch_size=batch_size)
    return encoders.pool_word_states(
        inputs, read_table(spark, data_dir, "word_vectors"), batch_size=batch_size
    )


def pretrained_encoder_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_encoder: Callable[[], encoders.Encoder] | None = None,
    batch_size: int = encoders.BATCH_SIZE,
) -> DataFrame:
    """Run a pretrained encoder over each full passage in windows and pool its hidden states.

    By default, uses the transformer stored in ``encoder_tokens``, ``encoder_positions`` and ``encoder_layers``
    on lowercased word and punctuation tokens. An encoder supplied through ``load_encoder`` receives the tokens
    in their original case. The vector is null for a passage with no tokens. Writes ``passage_vectors``.
    """
    documents = tokenize_passages(
        read_passages(spark, data_dir),
        mode="words_and_symbols",
        lower=load_encoder is None,
    )
    if load_encoder:
        pooled = encoders.pool_encoder_states(
            documents, load_encoder, batch_size=batch_size
        )
    else:
        weights = (
            read_table(spark, data_dir, f"encoder_{part}")
            for part in ("tokens", "positions", "layers")
        )
        pooled = encoders.pool_transformer_states(documents, *weights, batch_size)
    result = pooled.select(
        "passage_id",
        F.col("n_positions").alias("n_tokens"),
        F.col("pooled_masked").alias("vector"),
    )
    return write_table(
        result, f"{resolve_output_dir(spark, out_dir, 'encoder')}/passage_vectors"
    )


def attention_weights(
    spark: SparkSession, data_dir: str, heads: np.ndarray | None = None
) -> DataFrame:
    """Compute per-head attention weights over each passage's words; ``heads`` has one row per trained head."""
    vectors = read_table(spark, data_dir, "word_vectors")
    heads = attention.word_heads(vectors) if heads is None else np.asarray(heads)
    return attention.attention_weights(read_documents(spark, data_dir), vectors, heads)


def attention_pooling(
    spark: SparkSession, data_dir: str, heads: np.ndarray | None = None
) -> DataFrame:
    """Pool each passage's word vectors into one vector with multi-head attention; ``heads`` has one row per head."""
    vectors = read_table(spark, data_dir, "word_vectors")
    heads = attention.word_heads(vectors) if heads is None else np.asarray(heads)
    return attention.pool_words(read_documents(spark, data_dir), vectors, heads)


def skipgram_loss(
    spark: SparkSession,
    data_dir: str,
    examples: DataFrame | None = None,
    target_vectors: DataFrame | None = None,
    context_vectors: DataFrame | None = None,
) -> DataFrame:
    """Compute the skip-gram negative-sampling loss per passage.

    By default, evaluates the pretrained vectors on the passages. Alternatively, pass ``examples`` in the format of
    ``skipgram_training_data``, with ``target_vectors`` and optional ``context_vectors`` keyed by ``token_id``.
    """
    if (examples is None) != (target_vectors is None):
        raise ValueError("Give examples and target_vectors together.")
    if examples is not None:
        return vector_loss.examples_loss(
            examples, target_vectors, context_vectors or target_vectors
        )
    return vector_loss.text_loss(
        read_documents(spark, data_dir), read_table(spark, data_dir, "word_vectors")
    )
