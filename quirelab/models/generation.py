"""Generate continuations for a DataFrame of prompts by beam sampling from a next-token model.

Only a token's most probable successors can be sampled, so the model is first pruned to a lookup table of those. If
the table is small enough it is broadcast, and each task runs its prompts to completion. Otherwise all prompts advance
together, with one join per token. Random values are hashes of the prompt's key, so both strategies give the same text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.functions.arrays import pad_sequence
from quirelab.functions.batches import (
    Columns,
    Ragged,
    map_batches,
    to_list_array,
    to_numpy,
)
from quirelab.functions.draws import DEFAULT_SEED, random_key, uniform_array
from quirelab.models.next_word import UNKNOWN_TOKEN, predict_next_words
from quirelab.operators.joins import attach, fits_broadcast
from quirelab.operators.lookup import Entries, map_with_entries
from quirelab.operators.ordering import numbered, top_per_group
from quirelab.operators.vocabulary import decode, encode
from quirelab.session import IterationCheckpointer, materialize

_PROMPTS_PER_STEP = 128
_STATE_COLUMNS = ["_size", "_texts", "_totals"]


class SuccessorRanking(NamedTuple):
    """Precomputed successor ranks, one row per token, so that each step sorts small integers instead of scores.

    For each successor in ``ids``, ``as_new`` is its unpenalised rank and ``setback`` is the rank offset added when
    it is a repeat. ``scores`` and ``tokens`` are indexed by rank.
    """

    ids: np.ndarray
    as_new: np.ndarray
    setback: np.ndarray
    scores: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class Sampler:
    """A beam sampler that extends sequences to ``length`` tokens.

    A token's score is its log probability divided by ``temperature``, multiplied by ``penalty`` if the token is
    already in the sequence. Tokens are filtered to the ``top_k`` best, then to the smallest set that covers ``top_p``
    of their probability mass. Each step samples ``2 * beams`` of the remaining extensions across all beams, weighted
    by the softmax of their cumulative scores, and keeps the best ``beams``.
    """

    length: int = 100
    temperature: float = 0.7
    penalty: float = 2.0
    top_k: int = 50
    top_p: float = 0.95
    beams: int = 5

    def ranked(self, ids: np.ndarray, logs: np.ndarray) -> SuccessorRanking:
        """Rank each token's successor ``ids`` by score, with and without the repetition penalty. Break ties by id."""
        costs = logs / -self.temperature
        costs, candidate_ids = np.hstack([costs, costs * self.penalty]), np.hstack(
            [ids, ids]
        )
        order = np.lexsort([candidate_ids, costs])
        base_ranks, penalised_ranks = np.hsplit(
            order.argsort(axis=1).astype(np.int32), 2
        )
        scores, tokens = (
            np.take_along_axis(values, order, axis=1)
            for values in (-costs, candidate_ids)
        )
        return SuccessorRanking(
            ids, base_ranks.copy(), penalised_ranks - base_ranks, scores, tokens
        )

    def allowed(
        self, sequences: np.ndarray, last_tokens: np.ndarray, ranking: SuccessorRanking
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply top-k and top-p filtering to the successors of ``last_tokens`` for each prompt and beam.

        Return the flat ``ranking`` indices and scores of the ``top_k`` successors. Those outside ``top_p`` score -inf.
        """
        ids = ranking.ids[last_tokens]
        n_ids = int(max(ids.max(), sequences.max())) + 1
        beam_offsets = n_ids * np.arange(last_tokens.size).reshape(
            *last_tokens.shape, 1
        )
        if last_tokens.size * n_ids < 1 << 26:
            is_seen = np.zeros(last_tokens.size * n_ids, bool)
            is_seen[sequences + beam_offsets] = True
            is_repeat = is_seen.take(ids + beam_offsets)
        else:
            is_repeat = np.isin(
                ids + beam_offsets, sequences + beam_offsets, kind="sort"
            )
        ranks = ranking.as_new[last_tokens] + is_repeat * ranking.setback[last_tokens]
        ranks.sort()
        top_indices = (
            ranks[:, :, : self.top_k]
            + last_tokens[:, :, None].astype(np.int64) * ranking.scores.shape[1]
        )
        scores = ranking.scores.take(top_indices)
        weights = np.exp(scores - scores[:, :, :1])
        cum_weights = weights.cumsum(axis=2)
        return top_indices, np.where(
            cum_weights - weights < self.top_p * cum_weights[:, :, -1:], scores, -np.inf
        )

    def chosen(
        self, keys: np.ndarray, lengths: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Sample each prompt's extensions by cumulative score and return the indices to keep, best first."""
        # Sample without replacement by taking the smallest weighted exponential variates (the Gumbel-top-k trick).
        noise = -np.log1p(
            -uniform_array(
                0, "beam", keys[:, None], lengths[:, None], np.arange(scores.shape[1])
            )
        )
        n_samples = min(2 * self.beams, scores.shape[1])
        rows = np.arange(len(keys))[:, None]
        sampled = np.sort(
            np.argpartition(np.log(noise + 1e-300) - scores, n_samples - 1)[
                :, :n_samples
            ]
        )
        return sampled[
            rows, np.argsort(-scores[rows, sampled], kind="stable")[:, : self.beams]
        ]


def continue_prompts(
    prompts_df: DataFrame,
    model_df: DataFrame,
    key_columns: Sequence[str],
    sampler: Sampler | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace ``tokens`` with the prompt length ``n_prompt``, a generated ``continuation`` and its total ``score``.

    ``model_df`` holds next-word vectors (see ``next_word``) or n-gram counts (see ``language``); for n-grams, only
    the last word of each context is used. Out-of-vocabulary tokens and empty prompts become ``[UNK]``. Prompts that
    already reach the target length are not extended. Prompts that differ in ``key_columns`` are sampled independently.
    """
    sampler = sampler or Sampler()
    if sampler.penalty < 1:
        raise ValueError("A penalty below 1 would reward repeats.")
    successors_df = _top_successors(model_df, sampler.top_k + sampler.length - 1)
    unknown_row = successors_df.filter(F.col("token") == UNKNOWN_TOKEN).first()
    if unknown_row is None:
        raise ValueError(f"The language model cannot continue {UNKNOWN_TOKEN}.")
    encoded_df = encode(prompts_df, successors_df, unknown_row.token_id)
    ids = F.when(F.size("ids") > 0, F.col("ids")).otherwise(
        F.array(F.lit(unknown_row.token_id))
    )
    state = encoded_df.select(
        *prompts_df.drop("tokens").columns,
        F.size(ids).alias("n_prompt"),
        random_key(seed, "prompt", *key_columns).alias("_key"),
        F.least(F.size(ids), F.lit(sampler.length)).alias("_size"),
        # Pad with the first token: it is already in the sequence, so the repetition penalty is unaffected.
        F.flatten(
            F.array_repeat(pad_sequence(ids, sampler.length, ids[0]), sampler.beams)
        ).alias("_texts"),
        F.lit([0.0] + [-np.inf] * (sampler.beams - 1)).alias("_totals"),
    )
    table = successors_df.select("token_id", "ids", "logs")
    generated_df = (
        _generate_in_tasks if fits_broadcast(table) else _generate_with_joins
    )(state, table, sampler)
    new_ids = F.slice(
        "_texts",
        F.col("n_prompt") + 1,
        F.greatest(sampler.length - F.col("n_prompt"), F.lit(0)),
    )
    best_df = generated_df.withColumns(
        {"score": F.col("_totals")[0], "ids": new_ids}
    ).drop("_key", *_STATE_COLUMNS)
    decoded_df = decode(best_df, successors_df).withColumnRenamed(
        "tokens", "continuation"
    )
    return decoded_df.select(
        *prompts_df.drop("tokens").columns, "n_prompt", "continuation", "score"
    )


def _top_successors(model_df: DataFrame, n: int) -> DataFrame:
    """Return each ``token`` with the ``ids`` and log probabilities (``logs``) of its top ``n`` successors.

    Token ids are assigned in sorted token order.
    """
    probs_df = materialize(
        _counts_to_probabilities(model_df)
        if "context" in model_df.columns
        else predict_next_words(model_df, n)
    )
    vocab_df, _ = numbered(
        probs_df.select(F.col("context").alias("token")).distinct(),
        ["token"],
        "token_id",
    )
    vocab_df = vocab_df.withColumn("token_id", F.col("token_id").cast("int"))
    top_df = attach(
        top_per_group(probs_df, ["context"], [F.desc("count"), "word"], n),
        vocab_df.toDF("word", "id"),
        "word",
    )
    successors = F.sort_array(
        F.collect_list(F.struct("place", "id", F.log("count").alias("log")))
    )
    grouped_df = (
        top_df.groupBy(F.col("context").alias("token"))
        .agg(successors.alias("next"))
        .join(vocab_df, "token")
    )
    ids = pad_sequence(F.col("next.id"), n, F.lit(0))
    log_probs = pad_sequence(F.col("next.log"), n, F.lit(-np.inf))
    return materialize(
        grouped_df.select(
            "token", "token_id", ids.alias("ids"), log_probs.alias("logs")
        )
    )


def _counts_to_probabilities(counts_df: DataFrame) -> DataFrame:
    """Convert n-gram counts to bigram probabilities, using the unigram distribution after ``[UNK]``.

    A word that only occurs at the end of a text gets ``[UNK]`` as its successor.
    """
    bigrams_df = counts_df.select(
        F.substring_index("context", " ", -1).alias("context"), "word", "count"
    )
    words_df, contexts_df = (
        bigrams_df.select(F.col(name).alias("word")).distinct()
        for name in ("word", "context")
    )
    terminal_df = (
        materialize(words_df)
        .join(contexts_df, "word", "left_anti")
        .select("word", F.lit(UNKNOWN_TOKEN), F.lit(1))
    )
    bigrams_df = bigrams_df.union(
        bigrams_df.withColumn("context", F.lit(UNKNOWN_TOKEN))
    ).union(terminal_df)
    bigrams_df = materialize(
        bigrams_df.groupBy("context", "word").agg(F.sum("count").alias("count"))
    )
    totals_df = bigrams_df.groupBy("context").agg(
        F.sum("count").alias("total"), F.count("*").alias("kinds")
    )
    return attach(bigrams_df, totals_df, "context", load="kinds").selectExpr(
        "context", "word", "count / total as count"
    )


def _advance_prompts(
    sampler: Sampler,
    batch: pa.RecordBatch,
    ranking: SuccessorRanking,
    entry_indices: np.ndarray | None = None,
) -> Columns:
    """Run a batch of prompts to completion and return the updated state columns.

    If ``entry_indices`` gives the ``ranking`` row of each beam's last token, advance only one step.
    Unused beams duplicate the prompt's best beam, with a cumulative score of -inf.
    """
    keys, (lengths, sequences, beam_scores) = to_numpy(batch["_key"]), (
        to_numpy(batch[name]).copy() for name in _STATE_COLUMNS
    )
    sequences = sequences.reshape(len(keys), sampler.beams, -1)
    while len(active := np.flatnonzero(lengths < sampler.length)):
        last_tokens = (
            sequences[active, :, lengths[active] - 1]
            if entry_indices is None
            else entry_indices[active]
        )
        top_indices, scores = sampler.allowed(
            sequences[active, :, : lengths[active].max()], last_tokens, ranking
        )
        candidate_scores = (beam_scores[active, :, None] + scores).reshape(
            len(active), -1
        )
        selected = sampler.chosen(keys[active], lengths[active], candidate_scores)
        beam_scores[active] = np.take_along_axis(candidate_scores, selected, axis=1)
        selected = np.where(beam_scores[active] > -np.inf, selected, selected[:, :1])
        sequences[active] = sequences[active[:, None], selected // sampler.top_k]
        next_indices = np.take_along_axis(
            top_indices.reshape(len(active), -1), selected, axis=1
        )
        sequences[active, :, lengths[active]] = ranking.tokens.take(next_indices)
        lengths[active] += 1
        if entry_indices is not None:
            break
    return [
        lengths,
        to_list_array(sequences.reshape(len(keys), -1)),
        to_list_array(beam_scores),
    ]


def _generate_in_tasks(
    state: DataFrame, table: DataFrame, sampler: Sampler
) -> DataFrame:
    table = table.toArrow().sort_by("token_id")
    entries = {name: to_numpy(table[name].combine_chunks()) for name in ("ids", "logs")}
    broadcast_entries = state.sparkSession.sparkContext.broadcast(entries)
    ranking_cache = []

    def generate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        if not ranking_cache:
            ranking_cache.append(sampler.ranked(**broadcast_entries.value))
        for start in range(0, batch.num_rows, _PROMPTS_PER_STEP):
            chunk = batch.slice(start, _PROMPTS_PER_STEP)
            yield [
                *chunk.drop_columns(_STATE_COLUMNS).columns,
                *_advance_prompts(sampler, chunk, *ranking_cache),
            ]

    return map_batches(state, generate_batch, state.schema.toNullable())


def _generate_with_joins(
    state: DataFrame, table: DataFrame, sampler: Sampler
) -> DataFrame:
    def advance_batch(
        batch: pa.RecordBatch, matches: Ragged, entries: Entries
    ) -> Columns:
        unique_indices, entry_indices = np.unique(matches.values, return_inverse=True)
        ranking = sampler.ranked(
            entries["ids"][unique_indices], entries["logs"][unique_indices]
        )
        return _advance_prompts(
            sampler, batch, ranking, entry_indices.reshape(len(matches), -1)
        )

    checkpointer = IterationCheckpointer()
    added_schema = "_next_size int, _next_texts array<int>, _next_totals array<double>"
    last_tokens = F.array(
        *(
            F.col("_texts")[beam * sampler.length + F.col("_size") - 1]
            for beam in range(sampler.beams)
        )
    )
    state = checkpointer.store(state)
    for _ in range(
        state.agg(F.coalesce(F.min("_size"), F.lit(sampler.length))).first()[0],
        sampler.length,
    ):
        updated_df = map_with_entries(
            state.withColumn("_lasts", last_tokens),
            table,
            advance_batch,
            added_schema,
            "_lasts",
            _PROMPTS_PER_STEP,
        )
        state = checkpointer.store(
            updated_df.drop(*_STATE_COLUMNS).toDF(*state.columns)
        )
    return state
