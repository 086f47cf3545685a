"""An n-gram language model whose parameters are a table of counts (Brants et al. 2007).

Training is a grouped count, fine-tuning adds new counts to a pretrained model's (Bacchiani and Roark
2003), and scoring is a join, so neither the corpus nor the model has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelab.functions.draws import DEFAULT_SEED, uniform
from quirelab.functions.text import ngrams
from quirelab.operators.joins import attach, hint_shuffle_join
from quirelab.operators.ordering import top_per_group
from quirelab.session import materialize

# Padding token for the positions before a document's first word.
START_TOKEN = "<s>"


def _pad_with_start_tokens(tokens: Column | str, order: int) -> Column:
    return F.concat(F.array_repeat(F.lit(START_TOKEN), order - 1), tokens)


def _last_words(context: Column | str, n: int) -> Column:
    return F.substring_index(context, " ", -n)


def count_ngrams(documents_df: DataFrame, order: int) -> DataFrame:
    """Train a model by counting each ``word`` after each ``context`` of ``order - 1`` words."""
    ngrams_df = (
        documents_df.select(
            F.explode(ngrams(_pad_with_start_tokens("tokens", order), order)).alias(
                "gram"
            )
        )
        .groupBy("gram")
        .count()
    )
    context = F.substring_index("gram", " ", order - 1)
    return ngrams_df.select(
        context.alias("context"), _last_words("gram", 1).alias("word"), "count"
    )


def fine_tune(
    pretrained_df: DataFrame, documents_df: DataFrame, order: int
) -> DataFrame:
    """Add the n-gram counts of ``documents_df`` to those of a pretrained model."""
    combined_df = pretrained_df.unionByName(count_ngrams(documents_df, order))
    return combined_df.groupBy("context", "word").agg(F.sum("count").alias("count"))


def validation_loss(
    model_df: DataFrame, validation_df: DataFrame, order: int, n_words: int
) -> DataFrame:
    """Return ``n_tokens`` and the mean negative log probability (``loss``) for the n-gram counts in ``validation_df``.

    Witten-Bell smoothing interpolates longer contexts with shorter ones, down to a uniform distribution over
    ``n_words`` words. Losses are comparable across models only when this vocabulary size is the same.
    """
    unigrams_df = materialize(
        model_df.groupBy("word").agg(F.sum("count").alias("seen"))
    )
    total, n_distinct = unigrams_df.agg(
        F.coalesce(F.sum("seen"), F.lit(0)), F.greatest(F.count("*"), F.lit(1))
    ).first()
    train_count = F.coalesce("seen", F.lit(0))
    scored_df = attach(validation_df, unigrams_df, "word", "left").withColumn(
        "p", (train_count + n_distinct / n_words) / (total + n_distinct)
    )
    for context_length in range(1, order):
        suffix = _last_words("context", context_length).alias("recent")
        counts_df = materialize(
            model_df.groupBy(suffix, "word").agg(F.sum("count").alias("seen"))
        )
        contexts_df = counts_df.groupBy("recent").agg(
            F.sum("seen").alias("total"), F.count("*").alias("kinds")
        )
        scored_df = attach(
            scored_df.select(*validation_df.columns, "p", suffix),
            contexts_df,
            "recent",
            "left",
        )
        smoothed_prob = (train_count + F.col("kinds") * F.col("p")) / (
            F.col("total") + F.col("kinds")
        )
        scored_df = scored_df.join(
            hint_shuffle_join(counts_df), ["recent", "word"], "left"
        )
        scored_df = scored_df.withColumn("p", F.coalesce(smoothed_prob, "p"))
    return scored_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_tokens"),
        (-F.sum(F.col("count") * F.log("p")) / F.sum("count")).alias("loss"),
    )


def continue_texts(
    model_df: DataFrame,
    prompts_df: DataFrame,
    order: int,
    n_words: int,
    top_k: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Extend the ``tokens`` of every prompt by up to ``n_words`` words using top-k sampling.

    All prompts advance together, with one join per word. A prompt stops when its context is not in the model.
    """
    top_df = top_per_group(model_df, ["context"], [F.desc("count"), "word"], top_k)
    choices_df = materialize(
        top_df.groupBy("context").agg(
            F.collect_list(F.struct("word", "count")).alias("choices")
        )
    )
    for step in range(n_words):
        context = F.array_join(
            F.slice(
                _pad_with_start_tokens("tokens", order), F.size("tokens") + 1, order - 1
            ),
            " ",
        )
        joined_df = attach(
            prompts_df.withColumn("context", context), choices_df, "context", "left"
        )
        extended_df = joined_df.withColumn(
            "tokens", F.concat("tokens", _sample_word(step, seed))
        )
        prompts_df = materialize(extended_df.select(*prompts_df.columns))
    return prompts_df


def _sample_word(step: int, seed: int) -> Column:
    """Sample a word from ``choices``, weighted by count, by taking the smallest exponential variate.

    Return a single-element array, or an empty array if there are no choices.
    """

    def with_sampling_key(choice: Column) -> Column:
        key = (
            -F.log1p(
                -uniform(seed, "generate", "passage_id", F.lit(step), choice["word"])
            )
            / choice["count"]
        )
        return F.struct(key.alias("wait"), choice["word"].alias("word"))

    return F.array_compact(
        F.array(F.array_min(F.transform("choices", with_sampling_key))["word"])
    )
