"""Exact deduplication of incoming Parquet files with stateful streaming, using only DataFrame operations.

The first stream hashes each new document once into a narrow ledger table. The second aggregates the ledger into
keyed RocksDB state that never expires: per digest, the canonical (smallest) ``doc_id``, its location (file and
row), and a count. Partial aggregation merges duplicates before the shuffle, and no text is stored in the state.
The third checks new ledger rows for hash collisions: when a digest matches, the row's text and the canonical text
are fetched by location and compared in full. From earlier runs, only the stored entries are read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quirelab.llm.tables import drop_null_doc_ids, join_lookup_table, with_join_hint
from quirelab.operators.joins import bloom_prefilter
from quirelab.session import ScratchDir, materialize, settings_of
from quirelab.sources import folders
from quirelab.sources.tables import create_stream_reader

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Otherwise each partition's RocksDB instance stays open after the stream ends, holding threads and native memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Prune the scan to the files with digest matches if there are at most this many; otherwise scan all files.
_MAX_LISTED_FILES = 1000

_DOCUMENTS = "doc_id bigint, text string"
_LOCATED = "doc_id bigint, file string, row bigint"
_TABLES = {
    "ledger": f"digest string, {_LOCATED}",
    "entries": f"digest string, keeper struct<{_LOCATED}>, group_size bigint",
    "checks": "digest string, collides boolean",
}


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    # The pattern skips single spaces, which need no change and account for nearly all runs.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")),
        r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))",
        " ",
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


class DuplicateIndex:
    """Incremental deduplication index of the documents under ``source``, persisted in ``state_dir`` across runs.

    ``source`` is a directory or glob of Parquet files with ``doc_id`` and ``text``. Files may be added at any
    time, but must not change afterwards because the state references their rows by position.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.state_dir = state_dir
        self._digest = digest

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Ingest all files added since the last call. Safe to retry after a failure."""
        new_docs = _select_with_file_position(
            create_stream_reader(self.spark, _DOCUMENTS, files_per_batch).parquet(
                self.source
            )
        )
        ledger = new_docs.select(
            self._digest(normalise_whitespace(F.col("text"))).alias("digest"),
            "doc_id",
            "file",
            "row",
        )
        self._writer(ledger, "arrivals").start(
            self._path("ledger"), "parquet"
        ).awaitTermination()

        ledger_stream = create_stream_reader(
            self.spark, _TABLES["ledger"], files_per_batch
        ).parquet(self._path("ledger"))
        state = ledger_stream.groupBy("digest").agg(*_duplicate_group_aggregates())
        with settings_of(self.spark, STATE_SETTINGS):
            self._writer(state, "state").outputMode("update").foreachBatch(
                self._record
            ).start().awaitTermination()

        unchecked = create_stream_reader(self.spark, _TABLES["ledger"]).parquet(
            self._path("ledger")
        )
        self._writer(unchecked, "checked").foreachBatch(
            self._compare
        ).start().awaitTermination()

    def decisions(self) -> DataFrame:
        """Return one row per ingested document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Among texts that are equal after ``normalise_whitespace``, the smallest ``doc_id`` is kept, regardless of
        arrival order. Null text is treated as empty. Identical rows are all counted and returned, but only one is
        marked ``kept``. Rows with a null ``doc_id`` are excluded. Hash collisions are resolved by comparing the
        texts byte for byte. The result is empty if there are no documents.
        """
        # Canonical ids only decrease and counts only increase, so a batch written twice does not affect the result.
        latest_aggs = [
            F.min("keeper").alias("keeper"),
            F.max("group_size").alias("group_size"),
        ]
        entries = materialize(self._read("entries").groupBy("digest").agg(*latest_aggs))
        ledger = self._read("ledger")
        collisions = materialize(
            self._read("checks").filter("collides").select("digest").distinct()
        )
        if collisions.isEmpty():
            return _select_dedup_decisions(
                join_lookup_table(ledger, entries, "digest", load="group_size")
            )
        texts = materialize(
            self._fetch(materialize(join_lookup_table(ledger, collisions, "digest")))
        )
        groups = materialize(texts.groupBy("text").agg(*_duplicate_group_aggregates()))
        collision_free = join_lookup_table(
            ledger,
            materialize(entries.join(collisions, "digest", "left_anti")),
            "digest",
            load="group_size",
        )
        return _select_dedup_decisions(collision_free).unionByName(
            _select_dedup_decisions(
                join_lookup_table(texts, groups, "text", load="group_size")
            )
        )

    def _record(self, updated_entries: DataFrame, _: int) -> None:
        updated_entries.write.parquet(self._path("entries"), mode="append")

    def _compare(self, new_rows: DataFrame, _: int) -> None:
        """Compare new rows that share a digest against its canonical documents, and record any hash collisions.

        Earlier rows were compared with the canonical document at the time, so past canonical documents represent
        them all.
        """
        entries = self._read("entries")
        shared_digests = materialize(
            entries.filter("group_size > 1")
            .groupBy("digest")
            .agg(F.max("group_size").alias("n"))
        )
        candidates = materialize(
            join_lookup_table(new_rows, shared_digests, "digest", load="n").drop("n")
        )
        canonical_entries = entries.join(
            with_join_hint(materialize(candidates.select("digest").distinct())),
            "digest",
        )
        locations = materialize(
            canonical_entries.select("digest", "keeper.*")
            .unionByName(candidates)
            .distinct()
        )
        # Grouping by the full text compares every byte and merges exact duplicates before the shuffle.
        variants = self._fetch(locations).groupBy("digest", "text").count()
        collision_checks = materialize(
            variants.groupBy("digest").agg(
                (F.count("*") > 1).alias("collides"), F.sum("count").alias("fetched")
            )
        )
        if (
            collision_checks.agg(F.sum("fetched")).first()[0] or 0
        ) != locations.count():
            raise ValueError(
                f"Files under {self.source} were changed or removed after they had been read."
            )
        collision_checks.filter("collides").write.parquet(
            self._path("checks"), mode="append"
        )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Add the normalised ``text`` stored at each location. Other texts are filtered out before the shuffle."""
        source_docs = self.spark.read.schema(_DOCUMENTS).parquet(self.source)
        files = [
            row.file
            for row in locations.select("file").distinct().take(_MAX_LISTED_FILES + 1)
        ]
        if len(files) <= _MAX_LISTED_FILES:
            source_docs = source_docs.filter(F.col("_metadata.file_path").isin(files))
        matched = bloom_prefilter(
            _select_with_file_position(source_docs), locations, ["doc_id"]
        ).join(with_join_hint(locations), ["doc_id", "file", "row"])
        return matched.withColumn("text", normalise_whitespace(F.col("text")))

    def _writer(self, rows: DataFrame, checkpoint: str) -> DataStreamWriter:
        return rows.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", self._path(checkpoint)
        )

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _read(self, name: str) -> DataFrame:
        paths = (
            [self._path(name)] if folders.exists(self.spark, self._path(name)) else []
        )
        return self.spark.read.schema(_TABLES[name]).parquet(*paths)


def deduplicate_files(
    spark: SparkSession, source: str, state_dir: str | None = None
) -> DataFrame:
    """Return ``DuplicateIndex.decisions`` for all files under ``source``. Pass ``state_dir`` to resume across runs."""
    index = DuplicateIndex(spark, source, state_dir or ScratchDir(spark).path)
    index.catch_up()
    return index.decisions()


def exact_duplicates(docs: DataFrame, stored_in: str | None = None) -> DataFrame:
    """Return ``DuplicateIndex.decisions`` for a DataFrame. Columns other than ``doc_id`` and ``text`` are ignored.

    ``stored_in`` may point to a Parquet directory containing exactly these rows. It is streamed in place unless
    its column types need a cast; otherwise the rows are staged in temporary files.
    """
    if stored_in and {("doc_id", "bigint"), ("text", "string")} <= set(docs.dtypes):
        return materialize(deduplicate_files(docs.sparkSession, stored_in))
    with ScratchDir(docs.sparkSession) as staging_dir:
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        ).write.parquet(f"{staging_dir}/documents")
        return materialize(
            deduplicate_files(docs.sparkSession, f"{staging_dir}/documents")
        )


def _select_with_file_position(source_docs: DataFrame) -> DataFrame:
    metadata = F.col("_metadata")
    return drop_null_doc_ids(
        source_docs.select(
            "doc_id",
            "text",
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row"),
        )
    )


def _duplicate_group_aggregates() -> list[Column]:
    return [
        F.min(F.struct("doc_id", "file", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    ]


def _select_dedup_decisions(rows: DataFrame) -> DataFrame:
    is_canonical = F.struct("doc_id", "file", "row") == F.col("keeper")
    return rows.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_canonical.alias("kept"),
        "digest",
    )
