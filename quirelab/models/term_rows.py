"""Distributed corpus passes for models with one parameter row per term: topics, word vectors, text classifiers.

Documents are stored in small blocks, which are grouped into shards of bounded size, one per task. In each pass a
shard fetches the model rows for its terms once and emits one row per term, and these are summed by term. This is a
join and an aggregation, so it scales to any vocabulary size. A model of a few megabytes is kept on the driver and
broadcast instead of joined, which changes the query plan but not the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quirelab.functions.batches import (
    Columns,
    Ragged,
    as_schema,
    map_batches,
    run_start_mask,
    to_record_batch,
    to_list_array,
    to_numpy,
    to_ragged,
)
from quirelab.models.blocks import tree_reduce, serialise_block, deserialise_blocks
from quirelab.operators.embeddings import vector_sum
from quirelab.operators.joins import hint_shuffle_join, union_all
from quirelab.session import (
    IterationCheckpointer,
    get_broadcast_limit,
    limit_arrow_batch_size,
    materialize,
    release_shuffles,
    get_task_slots,
)

# Takes a block's documents, their term ids as row indices, and the model rows. Returns a row per term and a summary.
BlockVisitor = Callable[[pa.RecordBatch, Ragged, np.ndarray], Sequence]
# Takes the current model rows and their per-term sums. Returns the updated rows.
UpdateFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Takes a shard's serialised blocks, a sorted superset of their term ids, and the model rows for those ids.
_ShardFn = Callable[
    [Iterable[pa.RecordBatch], np.ndarray, np.ndarray], Iterator[Columns]
]

IDS_PER_BLOCK = 100_000
BLOCKS_PER_SHARD = 32
# A shard fetches and emits each of its terms' rows once, so rows narrower than this get proportionally larger shards.
_WIDE_ROW = 1024
_MOST_ENLARGED = 10
# Maximum size of a model kept on the driver. A pass needs several copies: rows, sums, update and broadcast.
DRIVER_MODEL_BYTES = 18 * 1024 * 1024

_BLOCKS = "shard int, block int, terms array<int>, rows binary"
_ROWS = "term_id int, vector array<float>"
# A panel is a range of this many term ids. A shard emits one message of partial sums per panel and one for its summary.
_PANEL_TERMS = 2048
_SUMMARY = -1
# Schema for a panel's model rows, with bitmaps of the terms that each shard needs in each part.
_PANELS = "block int, rows binary, needs array<struct<part: int, shard: int, marks: binary>>, summary array<double>"


@dataclass(frozen=True)
class TermMatrix:
    """One row of ``width`` values per zero-based ``term_id``: a NumPy array if small, otherwise a DataFrame.

    A DataFrame of sums omits all-zero rows.
    """

    spark: SparkSession
    rows: np.ndarray | DataFrame
    width: int
    _relay: IterationCheckpointer = field(default_factory=IterationCheckpointer)

    @classmethod
    def of(cls, df: DataFrame, n_terms: int, width: int, widest: int = 0) -> TermMatrix:
        """Build a matrix from ``term_id`` and ``vector`` columns. Set ``widest`` if later rows or sums are wider."""
        spark = df.sparkSession
        df = df.select("term_id", F.col("vector").cast("array<float>"))
        if 4 * n_terms * max(width, widest) > min(
            get_broadcast_limit(spark), DRIVER_MODEL_BYTES
        ):
            checkpointer = IterationCheckpointer()
            return cls(spark, checkpointer.store(df), width, checkpointer)
        vectors = df.toArrow().sort_by("term_id")["vector"].combine_chunks()
        return cls(spark, to_numpy(vectors).reshape(n_terms, width), width)

    def table(self) -> DataFrame:
        """Return the matrix as a DataFrame of ``term_id`` and ``vector``."""
        if isinstance(self.rows, DataFrame):
            return self.rows
        term_ids = np.arange(len(self.rows), dtype=np.int32)
        return self.spark.createDataFrame(
            pa.table({"term_id": term_ids, "vector": to_list_array(self.rows)})
        )

    def totals(self) -> np.ndarray:
        """Return the element-wise sum of all rows."""
        if isinstance(self.rows, DataFrame):
            return np.array(self.rows.agg(vector_sum("vector")).first()[0])
        return self.rows.sum(axis=0, dtype=np.float64)

    def updated(self, sums: TermMatrix, update: UpdateFn) -> TermMatrix:
        """Return a new matrix by applying ``update`` to each row and its ``sums`` (zero for terms in no block).

        The old rows are released and can no longer be read.
        """
        width = update(np.zeros((0, self.width)), np.zeros((0, sums.width))).shape[1]
        if isinstance(self.rows, np.ndarray):
            return TermMatrix(
                self.spark,
                update(self.rows, sums.rows).astype(np.float32, copy=False),
                width,
            )

        def update_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield [
                batch["term_id"],
                to_list_array(
                    update(to_numpy(batch["vector"]), to_numpy(batch["sums"]))
                ),
            ]

        joined = self.rows.join(
            hint_shuffle_join(sums.rows.toDF("term_id", "sums")), "term_id", "left"
        )
        joined = joined.withColumn(
            "sums",
            F.coalesce("sums", F.array_repeat(F.lit(0).cast("float"), sums.width)),
        )
        return TermMatrix(
            self.spark,
            self._relay.store(map_batches(joined, update_batch, _ROWS)),
            width,
            self._relay,
        )


class TermBlocks:
    """Documents with term ``ids``, hashed into blocks by ``key`` independently of the cluster configuration.

    The blocks are split into ``n_parts`` random parts, which are read, materialized and processed one at a time.
    Passing the model's maximum row ``width`` allows larger shards, which shuffle fewer rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: Sequence[str],
        n_ids: int,
        n_parts: int = 1,
        width: int = _WIDE_ROW,
    ):
        spark = documents.sparkSession
        blocks_per_part = n_ids // (n_parts * IDS_PER_BLOCK) + 1
        blocks_per_wave = (
            get_task_slots(spark)
            * BLOCKS_PER_SHARD
            * min(max(_WIDE_ROW // width, 1), _MOST_ENLARGED)
        )
        self.n_shards = min(
            blocks_per_part,
            get_task_slots(spark) * math.ceil(blocks_per_part / blocks_per_wave),
        )
        self._sums = IterationCheckpointer()
        self._states = [IterationCheckpointer() for _ in range(n_parts)]
        self._needs: dict[int, DataFrame] = {}
        limit_arrow_batch_size(spark)

        def encode_block(group_key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            ordered = block.drop_columns(["shard", "block"]).sort_by(
                [(name, "ascending") for name in key]
            )
            rows = pa.concat_batches(ordered.to_batches())
            ids = to_ragged(rows["ids"])
            terms, local_ids = np.unique(
                ids.values.astype(np.int32), return_inverse=True
            )
            rows = rows.drop_columns(["ids"]).append_column(
                "ids", ids.to_arrow(local_ids.astype(np.int32))
            )
            columns = [
                *(pa.array([value]) for value in group_key),
                to_list_array(terms[None]),
                [_packed(rows, terms)],
            ]
            return pa.table(columns, ["shard", "block", "terms", "rows"])

        block_id = F.pmod(F.xxhash64(*key), F.lit(blocks_per_part * n_parts)).cast(
            "int"
        )
        assigned = documents.withColumns(
            {"block": block_id, "shard": block_id % self.n_shards}
        )
        self._parts = []
        for part in range(n_parts):
            sharded = self._by_shard(
                assigned.where(f"block div {blocks_per_part} = {part}")
            )
            self._parts.append(
                materialize(
                    sharded.groupBy("shard", "block").applyInArrow(
                        encode_block, _BLOCKS
                    )
                )
            )
            if blocks_per_part > BLOCKS_PER_SHARD:
                release_shuffles(spark)

    def sweep(
        self, model: TermMatrix, visit: BlockVisitor, part: int = 0
    ) -> tuple[TermMatrix, np.ndarray] | None:
        """Run one pass over a part and return the per-term sums and summed summaries, or None if it is empty.

        The sums remain valid until the next pass ends.
        """
        if isinstance(model.rows, DataFrame):
            return self._summed(
                self._on_shards(model, partial(_parcels, visit), _BLOCKS, part)
            )
        broadcast_rows = model.spark.sparkContext.broadcast(model.rows)

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            acc = _TermAccumulator(
                np.arange(len(broadcast_rows.value)), broadcast_rows.value
            )
            for _, terms, block in _iter_blocks(batches):
                acc.add(visit, terms, block)
            yield from [] if acc.sums is None else [[acc.sums, acc.summary]]

        totals = tree_reduce(
            self._parts[part],
            self.n_shards,
            aggregate_partition,
            n_bytes=model.rows.nbytes,
        )
        broadcast_rows.destroy()
        return totals and (
            TermMatrix(model.spark, totals[0], totals[0].shape[1]),
            totals[1],
        )

    def train(
        self,
        model: TermMatrix,
        steps: Iterable[tuple[BlockVisitor, int]],
        update: UpdateFn,
    ) -> tuple[TermMatrix, list[np.ndarray | None]]:
        """Run a ``sweep`` and an ``update`` per (visitor, part) step. Return the final model and each step's summary.

        The update must preserve the row width and leave rows with zero sums unchanged. A large model is stored as
        whole panels, which send rows to the shards without a join and are updated where their sums are aggregated.
        """
        summaries = []
        width = model.width
        checkpointer = model._relay
        if isinstance(model.rows, np.ndarray):
            for visit, part in steps:
                sums, summary = self.sweep(model, visit, part) or (None, None)
                model = model.updated(sums, update) if sums else model
                summaries.append(summary)
            return model, summaries

        arrow_schema = to_arrow_schema(as_schema(_PANELS))

        def apply_update(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield to_record_batch(
                _update_panel(update, width, key[0].as_py(), batches), arrow_schema
            )

        panels = checkpointer.store(self._in_panels(model))
        for visit, part in steps:
            model_messages = map_batches(
                panels, partial(_build_shard_messages, part, width), _BLOCKS
            )
            sum_messages = self._met(
                part,
                model_messages,
                partial(_drain_messages, width),
                partial(_parcels, visit),
                _BLOCKS,
            )
            combined = panels.unionByName(sum_messages, allowMissingColumns=True)
            checkpointed = checkpointer.store(
                combined.groupBy("block").applyInArrow(apply_update, _PANELS)
            )
            summary_rows = (
                checkpointed.where(F.col("block") == _SUMMARY)
                .select("summary")
                .collect()
            )
            summaries.append(
                np.array(summary_rows[0].summary) if summary_rows else None
            )
            panels = checkpointed.where(F.col("block") != _SUMMARY)
        return (
            TermMatrix(
                model.spark,
                map_batches(panels, partial(_explode_panels, width), _ROWS),
                width,
                checkpointer,
            ),
            summaries,
        )

    def revise(
        self, model: TermMatrix, visit: BlockVisitor, part: int = 0
    ) -> tuple[TermMatrix, np.ndarray] | None:
        """Run a stateful ``sweep``: ``visit`` also returns the updated block, which replaces the stored one."""
        output = self._states[part].store(
            self._on_shards(model, partial(_parcels, visit), _BLOCKS, part)
        )
        self._parts[part] = output.where("shard is not null")
        aggregated = self._summed(output.where("shard is null"))
        if aggregated is None or isinstance(model.rows, DataFrame):
            return aggregated
        table = aggregated[0].rows.toArrow()
        sums = np.zeros((len(model.rows), aggregated[0].width), np.float32)
        sums[table["term_id"].to_numpy()] = to_numpy(table["vector"].combine_chunks())
        return TermMatrix(model.spark, sums, sums.shape[1]), aggregated[1]

    def map(
        self, model: TermMatrix, block_fn: BlockVisitor, schema: str, part: int = 0
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return its output columns as a DataFrame."""

        def map_shard(
            batches: Iterable[pa.RecordBatch], known: np.ndarray, rows: np.ndarray
        ) -> Iterator[Columns]:
            for _, terms, block in _iter_blocks(batches):
                yield block_fn(
                    block, to_ragged(block["ids"]), rows[np.searchsorted(known, terms)]
                )

        return self._on_shards(model, map_shard, schema, part)

    def documents(
        self, select: Callable[[pa.RecordBatch], Columns], schema: str, part: int = 0
    ) -> DataFrame:
        """Return the columns that ``select`` extracts from the documents in their current state."""
        return map_batches(
            self._parts[part],
            lambda batch: map(select, deserialise_blocks(batch["rows"])),
            schema,
        )

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.n_shards, "shard")

    def _on_shards(
        self, model: TermMatrix, shard_fn: _ShardFn, schema: str, part: int
    ) -> DataFrame:
        blocks = self._parts[part]
        arrow_schema = to_arrow_schema(as_schema(schema))
        width = model.width

        def process_shard(
            batches: Iterable[pa.RecordBatch], known: np.ndarray, rows: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            return (
                to_record_batch(columns, arrow_schema)
                for columns in shard_fn(batches, known, rows)
            )

        if isinstance(model.rows, np.ndarray):
            broadcast_rows = model.spark.sparkContext.broadcast(model.rows)
            return blocks.mapInArrow(
                lambda batches: process_shard(
                    batches, np.arange(len(broadcast_rows.value)), broadcast_rows.value
                ),
                schema,
            )

        if part not in self._needs:
            self._needs[part] = materialize(
                blocks.select("shard", F.explode("terms").alias("term_id")).distinct()
            )
        # Each term appears at most once per shard, so the join has no hot keys.
        model_rows = self._needs[part].join(
            hint_shuffle_join(model.rows), "term_id", "left"
        )
        model_rows = model_rows.select("shard", "term_id", "vector")
        return self._met(
            part, model_rows, partial(_drain_batches, width=width), shard_fn, schema
        )

    def _met(
        self,
        part: int,
        model_rows: DataFrame,
        drain_fn: Callable,
        shard_fn: _ShardFn,
        schema: str,
    ) -> DataFrame:
        """Run ``shard_fn`` per shard, buffering its ``model_rows`` (sorted first) and streaming its blocks in order."""
        blocks = self._parts[part]
        arrow_schema = to_arrow_schema(as_schema(schema))
        block_columns = blocks.columns
        model_columns = model_rows.columns

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered = []
            for batch in batches:
                buffered.append(
                    batch.select(model_columns)[: batch["block"].null_count]
                )
                if len(buffered[-1]) < len(batch):
                    block_batches = (
                        b.select(block_columns)[b["block"].null_count :]
                        for b in chain([batch], batches)
                    )
                    yield from (
                        to_record_batch(columns, arrow_schema)
                        for columns in shard_fn(block_batches, *drain_fn(buffered))
                    )

        combined = blocks.unionByName(model_rows, allowMissingColumns=True)
        return (
            self._by_shard(combined)
            .sortWithinPartitions("block")
            .mapInArrow(process_shard, schema)
        )

    def _in_panels(self, model: TermMatrix) -> DataFrame:
        def encode_panel(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            matrix = to_numpy(rows.sort_by("term_id")["vector"].combine_chunks())
            return pa.table(
                {"block": pa.array([key[0]]), "rows": [_compress_rows(matrix)]}
            )

        assigned = model.rows.withColumn(
            "block", F.expr(f"int(term_id div {_PANEL_TERMS})")
        )
        panels = assigned.groupBy("block").applyInArrow(
            encode_panel, "block int, rows binary"
        )
        terms = union_all(
            part.select(F.lit(n).alias("part"), "shard", "terms")
            for n, part in enumerate(self._parts)
        )
        bitmaps = map_batches(
            terms, _build_term_bitmaps, "block int, part int, shard int, marks binary"
        )
        routing_table = bitmaps.groupBy("block").agg(
            F.collect_list(F.struct("part", "shard", "marks")).alias("needs")
        )
        return panels.join(hint_shuffle_join(routing_table), "block", "left")

    def _summed(self, messages: DataFrame) -> tuple[TermMatrix, np.ndarray] | None:
        sums = self._sums.store(
            messages.groupBy("block").applyInArrow(
                _reduce_messages, f"{_ROWS}, summary array<double>"
            )
        )
        summary_rows = (
            sums.where(F.col("term_id") == _SUMMARY).select("summary").collect()
        )
        if not summary_rows:
            return None
        width, *summary = summary_rows[0].summary
        term_sums = sums.where(F.col("term_id") != _SUMMARY).drop("summary")
        return TermMatrix(messages.sparkSession, term_sums, int(width)), np.array(
            summary
        )


def _drain_batches(
    held: list[pa.RecordBatch], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drain the buffered batches into sorted term ids and a matrix of their rows. Null vectors become zeros."""
    term_ids = np.sort(np.concatenate([to_numpy(batch["term_id"]) for batch in held]))
    rows = np.zeros(
        (len(term_ids), width), held[0]["vector"].type.value_type.to_pandas_dtype()
    )
    while held:
        if len(batch := held.pop().drop_null()):
            rows[np.searchsorted(term_ids, to_numpy(batch["term_id"]))] = to_numpy(
                batch["vector"]
            )
    return term_ids, rows


def _compress_rows(rows: np.ndarray) -> bytes:
    """Losslessly compress float32 rows, split into byte planes because signs and exponents vary little."""
    planes = (
        np.ascontiguousarray(rows, np.float32).view(np.uint8).reshape(-1, 4).T.copy()
    )
    return serialise_block(pa.record_batch(list(planes), names=list("0123")), "zstd")


def _decompress_rows(compressed: pa.Array) -> Iterator[np.ndarray]:
    """Decompress each value of a binary column into a flat float32 array in row-major order."""
    for planes in deserialise_blocks(compressed):
        yield np.stack([plane.to_numpy() for plane in planes.columns], axis=1).view(
            np.float32
        ).ravel()


def _build_term_bitmaps(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a bitmap of the terms present in a batch of blocks for each panel, part and shard."""
    shard_keys = np.stack([to_numpy(batch["part"]), to_numpy(batch["shard"])], axis=1)
    for shard_key in np.unique(shard_keys, axis=0):
        terms = (
            batch["terms"]
            .filter((shard_keys == shard_key).all(axis=1))
            .flatten()
            .to_numpy()
        )
        term_mask = np.zeros(
            (terms.max(initial=0) // _PANEL_TERMS + 1, _PANEL_TERMS), bool
        )
        term_mask.flat[terms] = True
        if len(panels := np.flatnonzero(term_mask.any(axis=1))):
            bitmaps = [np.packbits(term_mask[panel]).tobytes() for panel in panels]
            yield [
                panels,
                *(np.full(len(panels), value) for value in shard_key),
                bitmaps,
            ]


def _build_shard_messages(
    part: int, width: int, panels: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield one message per panel and shard with the model rows, if any, that the shard needs for ``part``."""
    for panel, routes, values in zip(
        panels["block"].to_pylist(), panels["needs"], _decompress_rows(panels["rows"])
    ):
        shard_bitmaps = {}
        for route in routes.as_py() or []:
            if route["part"] == part:
                shard_bitmaps[route["shard"]] = shard_bitmaps.get(
                    route["shard"], 0
                ) | np.frombuffer(route["marks"], np.uint8)
        for shard, bitmap in shard_bitmaps.items():
            offsets = np.flatnonzero(np.unpackbits(bitmap))
            terms = panel * _PANEL_TERMS + offsets
            rows = values.reshape(-1, width)[offsets]
            yield [[shard], [None], to_list_array(terms[None]), [_compress_rows(rows)]]


def _drain_messages(
    width: int, held: list[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Drain the buffered messages into sorted term ids and a matrix of their rows, like ``_drain_batches``."""
    term_ids = np.sort(
        np.concatenate([batch["terms"].flatten().to_numpy() for batch in held])
    )
    rows = np.zeros((len(term_ids), width), np.float32)
    while held:
        batch = held.pop()
        for terms, values in zip(batch["terms"], _decompress_rows(batch["rows"])):
            rows[np.searchsorted(term_ids, terms.values.to_numpy())] = values.reshape(
                -1, width
            )
    return term_ids, rows


def _update_panel(
    update: UpdateFn, width: int, panel: int, batches: Iterator[pa.RecordBatch]
) -> Columns:
    """Update a panel from its previous state (null ``terms``) and messages, or merge summaries for ``_SUMMARY``."""
    if panel == _SUMMARY:
        return [
            [panel],
            [None],
            [None],
            to_list_array(_merge_summaries(batches)[None, 1:]),
        ]
    previous = []

    def iter_messages() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            previous.extend(filter(len, [batch.filter(batch["terms"].is_null())]))
            yield batch.filter(batch["terms"].is_valid())

    sums = _sum_panel(iter_messages())
    rows = next(_decompress_rows(previous[0]["rows"])).reshape(-1, width)
    rows = rows if sums is None else update(rows, sums[: len(rows)].astype(np.float32))
    return [[panel], [_compress_rows(rows)], previous[0]["needs"], [None]]


def _explode_panels(width: int, panels: pa.RecordBatch) -> Iterator[Columns]:
    for panel, values in zip(
        panels["block"].to_pylist(), _decompress_rows(panels["rows"])
    ):
        yield [
            panel * _PANEL_TERMS + np.arange(len(values) // width),
            to_list_array(values.reshape(-1, width)),
        ]


def _cast_ids(kind: pa.DataType, block: pa.RecordBatch) -> pa.RecordBatch:
    return block.set_column(
        block.schema.get_field_index("ids"), "ids", block["ids"].cast(pa.list_(kind))
    )


def _packed(block: pa.RecordBatch, terms: np.ndarray) -> bytes:
    """Serialise and compress a block's documents, since a join-based pass shuffles all of them."""
    return serialise_block(
        _cast_ids(pa.uint16(), block) if len(terms) <= 1 << 16 else block, "zstd"
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Columns, np.ndarray, pa.RecordBatch]]:
    """Yield each block's metadata columns, term ids and deserialised documents."""
    for batch in batches:
        for i, block in enumerate(deserialise_blocks(batch["rows"])):
            terms = batch["terms"][i].values.to_numpy()
            yield batch.slice(i, 1).columns[:-1], terms, _cast_ids(pa.int32(), block)


class _TermAccumulator:
    """Accumulates the per-term sums and the summary over the blocks that a task processes."""

    def __init__(self, known: np.ndarray, rows: np.ndarray):
        self.known = known
        self.rows = rows
        self.sums = None
        self.summary = 0.0

    def add(
        self, visit: BlockVisitor, terms: np.ndarray, block: pa.RecordBatch
    ) -> list[pa.RecordBatch]:
        indices = np.searchsorted(self.known, terms)
        sums, summary, *updated_blocks = visit(
            block, to_ragged(block["ids"]), self.rows[indices]
        )
        if self.sums is None:
            self.sums = np.zeros((len(self.known), sums.shape[1]), np.float32)
        self.sums[indices] += sums
        self.summary += summary
        return updated_blocks


def _parcels(
    visit: BlockVisitor,
    batches: Iterable[pa.RecordBatch],
    known: np.ndarray,
    rows: np.ndarray,
) -> Iterator[Columns]:
    """Yield a shard's updated blocks, if any, then its messages, with a null ``shard`` and the panel as ``block``."""
    acc = _TermAccumulator(known, rows)
    for metadata, terms, block in _iter_blocks(batches):
        yield from (
            [*metadata, [_packed(updated_block, terms)]]
            for updated_block in acc.add(visit, terms, block)
        )
    if acc.sums is None:
        return
    yield [
        [None],
        [_SUMMARY],
        [[acc.sums.shape[1]]],
        [np.asarray(acc.summary, np.float64).tobytes()],
    ]
    nonzero = np.flatnonzero(acc.sums.any(axis=1))
    panels, sizes = np.unique(known[nonzero] // _PANEL_TERMS, return_counts=True)
    for panel, indices in zip(panels, np.split(nonzero, np.cumsum(sizes))):
        yield [
            [None],
            [panel],
            to_list_array(known[None, indices] % _PANEL_TERMS),
            [_compress_rows(acc.sums[indices])],
        ]


def _sum_panel(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
    """Sum one panel's messages by term in a streaming pass. Return None if there are no messages."""
    totals = None
    for batch in batches:
        for offsets, values in zip(batch["terms"], _decompress_rows(batch["rows"])):
            if totals is None:
                totals = np.zeros((_PANEL_TERMS, len(values) // len(offsets)))
            totals[offsets.values.to_numpy()] += values.reshape(len(offsets), -1)
    return totals


def _merge_summaries(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the row width of the shards' sums, followed by the element-wise total of their summaries."""
    width, total = 0, 0.0
    for batch in batches:
        for widths, payload in zip(batch["terms"], batch["rows"]):
            width = widths[0].as_py()
            total = total + np.frombuffer(payload.as_py(), np.float64)
    return np.append(width, total)


def _reduce_messages(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a panel's messages to per-term sums or, for ``_SUMMARY``, to the row width followed by the summary."""
    if (panel := key[0].as_py()) == _SUMMARY:
        ids = [_SUMMARY]
        rows = np.zeros((1, 0))
        summaries = _merge_summaries(batches)[None]
    else:
        totals = _sum_panel(batches)
        nonzero = np.flatnonzero(totals.any(axis=1))
        ids = panel * _PANEL_TERMS + nonzero
        rows = totals[nonzero]
        summaries = np.zeros((len(nonzero), 0))
    columns = [
        pa.array(ids, pa.int32()),
        to_list_array(rows.astype(np.float32)),
        to_list_array(summaries),
    ]
    yield pa.record_batch(columns, names=["term_id", "vector", "summary"])


def weighted_sums(
    index_lists: Ragged, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum of the ``rows`` selected by each index list (a sparse-dense matrix product)."""
    sums = np.zeros((len(index_lists), rows.shape[1]), rows.dtype)
    for list_idx, flat_idx, valid_mask in index_lists.padded(rows.shape[1]):
        sums[list_idx] = (
            (weights[flat_idx] * valid_mask).astype(rows.dtype)[:, None]
            @ rows[index_lists.values[flat_idx]]
        )[:, 0]
    return sums


def sums_by_term(
    index_lists: Ragged, weights: np.ndarray, list_vectors: np.ndarray, n_terms: int
) -> np.ndarray:
    """Compute each term's weighted sum of the vectors of the lists containing it (the transposed sparse product)."""
    order = np.argsort(index_lists.values)
    inverted_index = Ragged(
        np.bincount(index_lists.values, minlength=n_terms), index_lists.owners()[order]
    )
    return weighted_sums(inverted_index, weights[order], list_vectors)


def sums_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the sum of the rows for each id."""
    order = np.argsort(ids)
    group_starts = np.flatnonzero(run_start_mask(ids[order]))
    groups = Ragged(np.diff(group_starts, append=len(ids)), order)
    return ids[order[group_starts]], weighted_sums(
        groups, np.ones(len(ids), rows.dtype), rows
    )
