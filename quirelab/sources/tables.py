"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quirelab.session import get_task_slots
from quirelab.sources.folders import get_size_bytes

SCHEMAS = {
    "work_metadata": """work_id string, title string, author string, birth_year int, death_year int,
        languages string, downloads bigint, subjects string, media_type string""",
    "catalog_feed": """public_id bigint, media_type string, title string, languages string, credits string,
        subjects string, shelves string""",
    "books": "book_id bigint, public_id bigint, language_code int, type_code int, shelf string, downloads bigint",
    "authors": "author_id bigint, author_name string",
    "book_authors": "book_id bigint, author_id bigint",
    "titles": "book_id bigint, title string",
    "curated_works": "public_id bigint, pub_year int, gender string, penname string",
    "book_files": "file_name string, fetched_at timestamp, raw_bytes binary",
    "passages": """passage_id bigint, source_run string, work_id string, author_id bigint, author_name string,
        title string, excerpt array<string>, text_lines int, birth_year int, death_year int, downloads bigint,
        topic string, second_topic string""",
    "model_scores": """passage_id bigint, run_name string, task string, split string, y_true int,
        logits array<float>, y_prob double""",
    "word_vectors": "word string, vector array<float>",
    "lexicon": "word string, is_stop boolean, polarity double, subjectivity double",
}

# Schemas of the pretrained model weight tables.
MODEL_SCHEMAS = {
    "encoder_tokens": "token string, vector array<float>",
    "encoder_positions": "pos bigint, vector array<float>",
    "encoder_layers": """layer_no bigint, wq array<float>, wk array<float>, wv array<float>, w1 array<float>,
        w2 array<float>""",
    "language_model": "token string, input_vector array<float>, output_vector array<float>, bias float",
}

# Below this many bytes per core, a table in a few files has too few row groups to keep all cores busy.
_SMALL_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema((SCHEMAS | MODEL_SCHEMAS)[name]).parquet(
        table_path(data_dir, name)
    )


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint of a table's file paths, sizes and modification times, without opening the files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path(data_dir, name))
    )
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passages for text processing, repartitioning if the table is too small to use all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "passages"),
        table_path(data_dir, "passages"),
        "passage_id",
    )


def stream_passages(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the passages as a stream, repartitioned as in ``read_passages``."""
    passages = stream_table(spark, data_dir, "passages", files_per_batch)
    return repartition_if_small(
        passages, table_path(data_dir, "passages"), "passage_id"
    )


def repartition_if_small(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if the table at ``path`` has too few files and bytes to use all cores."""
    spark = df.sparkSession
    files = spark.read.schema(df.schema).parquet(path).inputFiles()
    n_cores = get_task_slots(spark)
    if (
        len(files) < n_cores
        and get_size_bytes(spark, path) < n_cores * _SMALL_BYTES_PER_CORE
    ):
        return df.repartition(n_cores, key)
    return df


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that reads every file once, regardless of its age."""
    # By default Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def table_pattern(data_dir: str, name: str) -> str:
    """Return ``table_path`` as a glob. Streaming sources reject a single file's path but accept a matching glob."""
    return table_path(data_dir, f"{{{name}}}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    return create_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        table_pattern(data_dir, name)
    )


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``ValueError`` if a declared column is missing from a table's files or has a different type."""
    for name in names:
        actual = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        expected = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[name])
        }
        mismatches = [
            f"{column} {dtype}"
            for column, dtype in expected.items()
            if actual.get(column) != dtype
        ]
        if mismatches:
            raise ValueError(f"Table {name} lacks the columns: {', '.join(mismatches)}")


def conform_columns(
    df: DataFrame, schema: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns, then select, order and cast them to match ``schema``."""
    df = df.withColumnsRenamed(dict(renames or {}))
    target_schema = StructType.fromDDL(schema)
    missing = [name for name in target_schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the columns: {', '.join(missing)}")
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in target_schema)
    )
