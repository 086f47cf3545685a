"""Input tables for tests. All books, names and texts here are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from quirelab.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

# Base id that exceeds both the 32-bit range and every id in the sample tables.
LARGE_ID = 5_000_000_000


def get_sample_tables_dir(scale: str) -> Path:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


def table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling omitted fields with nulls."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_tables(out_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the given tables as Parquet and return their directory."""
    out_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), out_dir / f"{name}.parquet")
    return str(out_dir)


def make_passage(passage_id: int, *lines: str, **columns: object) -> dict:
    """Build a ``passages`` row for the main run, padding the excerpt to 50 lines with blanks."""
    defaults = {
        "passage_id": passage_id,
        "source_run": "main",
        "work_id": f"WK{passage_id}",
        "text_lines": 0,
    }
    return defaults | {"excerpt": [*lines, *[""] * (50 - len(lines))]} | columns


def make_book(n_lines: int, edition: str = "first", line_end: str = "\n") -> bytes:
    """Build a book file with a header, numbered lines and a footer."""
    lines = (f"Line {i} of the {edition} edition." for i in range(n_lines))
    return line_end.join(
        ["Header", "*** START OF IT ***", *lines, "*** END OF IT ***", "Footer"]
    ).encode()


def make_delivery(public_id: int, day: int, content: bytes | None) -> tuple:
    """Build a ``book_files`` row."""
    return (
        f"WK{public_id}_text.txt",
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day),
        content,
    )


def _make_edge_case_rows() -> dict[str, list]:
    titles = ["", ' a "b", \\ c\r\nd ', None, "#\r", "\\", "x" * 9000, "\U00010330"]
    work_ids = range(LARGE_ID, LARGE_ID + len(titles))
    subjects = "{\"Brom's tales -- Fiction,\N{NO-BREAK SPACE}Oddities\", 'Riddles, -- Riddles'}"
    edge_case_files = [
        b"\xef\xbb\xbf*** START OF\rone\x0btwo\x0cthree\xc2\x85four\xe2\x80\xa8 \n*** END OF\n*** START OF\nx",
        b"*** END OF\n *** START OF\n*** start of\nOnly text.",
        b"no marker, and its last line has no end \t\n\n*** START OF",
        'Filler here. "Stop!" Dr. No?\N{NO-BREAK SPACE}Yes...  \U00010330 fell.\tEnd! And some more'.encode(),
        b"overlong \xc0\xaf",
        b"surrogate \xed\xa0\x80",
        b"",
    ]
    score_defaults = {"run_name": "edge", "task": "binary", "split": "val"}
    return {
        "work_metadata": [
            *(
                (f"WK{n}", t, "Odd, Ann", -44, 12, "['en']", None, subjects, "Text")
                for n, t in zip(work_ids, titles)
            ),
            *(
                (
                    f"WK{3 * LARGE_ID + n}",
                    "",
                    "Unlisted",
                    1,
                    2,
                    "['en']",
                    0,
                    subjects,
                    "Text",
                )
                for n in range(15)
            ),
            (
                "WK",
                "",
                "Odd, Ann",
                1,
                2,
                "['en']",
                0,
                "{'etc.', '... -- 19th century'}",
                "Text",
            ),
            ("WK99999999999999999999", "", "", None, None, "[]", 0, "set()", ""),
            ("wk12\n", None, None, None, None, "['en']", None, "{' , '}", "Text"),
            ("WK0007000000", None, None, None, None, "['en', 'fr']", None, None, None),
        ]
        * 2,
        "catalog_feed": [
            *(
                (
                    n,
                    "Text",
                    None,
                    "en",
                    None,
                    " A--B ;; -- C;A -- B -- ;\tA--B",
                    ";S; S ;",
                )
                for n in work_ids
            ),
            (LARGE_ID - 1, "Text", None, "en", None, " ; ", None),
        ]
        * 2,
        "books": [
            *((n, n, 1, 5, " ", None) for n in work_ids),
            (LARGE_ID - 1, LARGE_ID, 1, None, "", 1),
            (LARGE_ID - 2, None, 1),
        ],
        "authors": [
            (LARGE_ID, "Odd, Ann"),
            (LARGE_ID + 1, "Odd, Ann"),
            (LARGE_ID + 2, None),
            (LARGE_ID + 3, "Odd, A."),
        ],
        "book_authors": [
            *((n, LARGE_ID + author) for n in work_ids for author in range(5)),
            (LARGE_ID - 1, LARGE_ID),
        ]
        * 2,
        "titles": [
            (LARGE_ID, None),
            (LARGE_ID, "b"),
            (LARGE_ID, "B"),
            (LARGE_ID, "b"),
            (LARGE_ID + 1, None),
            (LARGE_ID - 9, "no such book"),
        ],
        "curated_works": [
            (LARGE_ID, None, "F", "N"),
            (LARGE_ID, -5, None, "Y"),
            (LARGE_ID, -5, "M"),
            (LARGE_ID + 3, 1868),
            (LARGE_ID - 9,),
        ],
        "book_files": [
            make_delivery(LARGE_ID, 2, make_book(5000, line_end="\r\n")),
            make_delivery(LARGE_ID, 1, make_book(200, "older")),
            make_delivery(LARGE_ID + 1, 1, make_book(62)),
            make_delivery(LARGE_ID + 2, 1, make_book(63)),
            make_delivery(LARGE_ID + 3, 1, make_book(200)),
            make_delivery(LARGE_ID + 3, 2, b"\xff"),
            make_delivery(LARGE_ID + 4, 1, None),
            *(
                make_delivery(2 * LARGE_ID + n, 1, content)
                for n, content in enumerate(edge_case_files)
            ),
            ("WK1_text.txt\n", *make_delivery(1, 1, make_book(200))[1:]),
        ]
        * 2,
        "passages": [
            make_passage(-7, "the", topic="\U00010330", author_id=9),
            make_passage(LARGE_ID, work_id=f"WK{LARGE_ID}", topic="", downloads=3),
            make_passage(
                LARGE_ID + 1,
                "e\N{COMBINING ACUTE ACCENT}_x it's A-b ½ x²",
                "THE\N{NO-BREAK SPACE}the,\tof !",
            ),
            make_passage(
                LARGE_ID + 2,
                "the " * 3000,
                topic="\N{FULLWIDTH LATIN CAPITAL LETTER A}",
                author_id=LARGE_ID,
            ),
            make_passage(
                LARGE_ID + 3,
                " ".join(["of", "and"] * 63),
                source_run="other",
                work_id=f"WK{LARGE_ID}",
            ),
            make_passage(
                LARGE_ID + 4,
                " ".join(["of", "and"] * 63),
                "zzyzx",
                source_run="pool",
                work_id=f"WK{LARGE_ID}",
            ),
        ],
        "model_scores": [
            *(
                score_defaults
                | {"passage_id": n, "y_true": n % 3 % 2, "y_prob": n / 100}
                for n in range(101)
            ),
            *(
                score_defaults
                | {
                    "passage_id": -n,
                    "y_true": n % 2,
                    "y_prob": np.nextafter(n / 10, n % 2),
                }
                for n in range(1, 10)
            ),
            (200, "edge", "binary", "val", 2, None, 0.5),
            (201, "edge", "binary", "val", 1, None, 1.5),
            (202, "edge", "binary", "test", 0, None, 0.5),
            (LARGE_ID + 1, "lone", "multiclass", "val", 0, [9000.0, 9000.0]),
            (LARGE_ID + 2, "lone", "multiclass", "test", 0, [-9000.0, 9000.0]),
            (LARGE_ID + 3, "lone", "multiclass", "test", 2, [0.0, 1.0]),
            (LARGE_ID + 4, "lone", "multiclass", "test", -1, [0.0, 1.0]),
            (LARGE_ID + 1, "single", "clustering", "val", 4, [1.0]),
            (LARGE_ID + 2, "single", "clustering", "val", 4, []),
        ]
        * 2,
        "word_vectors": [
            (word, [0.5] * 100)
            for word in ("two words", "3", '"', "it's", "z\N{EM SPACE}")
        ],
        "lexicon": [("zzyzx", False, 1.0, None)],
    }


def copy_with_edge_case_rows(source_dir: Path, out_dir: Path) -> str:
    """Copy the input tables and append edge-case rows to each."""
    for name, rows in _make_edge_case_rows().items():
        original = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = table(name, rows)
        if "word" in edge_cases.column_names:
            edge_cases = edge_cases.filter(
                ~np.isin(edge_cases["word"], original["word"])
            )
        pq.write_table(
            pa.concat_tables([original.cast(edge_cases.schema), edge_cases]),
            out_dir / f"{name}.parquet",
        )
    return str(out_dir)


def reordered(source_dir: Path, out_dir: Path, n_files: int = 5) -> str:
    """Copy the input tables, shuffling each table's rows across ``n_files`` files."""
    rng = np.random.default_rng(1)
    for name in SCHEMAS:
        original = pq.read_table(source_dir / f"{name}.parquet")
        (out_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(
            np.array_split(rng.permutation(original.num_rows), n_files)
        ):
            pq.write_table(
                original.take(indices),
                out_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(out_dir)


SUBJECTS = ("sea", "war", "love")


def planted(out_dir: Path, n_passages: int = 450) -> str:
    """Write a synthetic corpus with five authors and three subjects.

    It includes blank, out-of-vocabulary, duplicate and unlabelled passages.
    """
    rng = np.random.default_rng(7)
    clusters = [*SUBJECTS, *(f"pen{author}x" for author in range(5)), "common"]
    words = {cluster: [f"{cluster}{i}" for i in range(25)] for cluster in clusters}
    centroids = dict(zip(clusters, rng.normal(size=(len(clusters), 100)) / 3))
    vectors = [
        (word, centroids[cluster] + rng.normal(size=100) / 6)
        for cluster in clusters
        for word in words[cluster]
    ]

    passages = []
    for i in range(n_passages):
        author, subject = min(i % 6, 4), SUBJECTS[i // 6 % 3]
        candidate_words = words[subject] * 2 + words[f"pen{author}x"] + words["common"]
        lines = (" ".join(rng.choice(candidate_words, 6)) for _ in range(20))
        labels = {
            "author_id": LARGE_ID + author,
            "topic": subject,
            "birth_year": 1800,
            "work_id": f"WK{i % 90}",
        }
        passages.append(make_passage(i, *lines, text_lines=i, **labels))
    passages += [passages[0] | {"passage_id": 1000 + i} for i in range(5)]
    passages += [
        passages[i] | {"passage_id": 1100 + i, "source_run": "pool", "text_lines": -1}
        for i in range(9)
    ]
    passages += [
        passages[1]
        | {"passage_id": 2000, "author_id": None, "topic": None, "birth_year": 1750},
        make_passage(2001, author_id=LARGE_ID, topic="sea", birth_year=1800),
        make_passage(2002, "unheard of", author_id=LARGE_ID, topic="war"),
    ]
    lexicon = [(word, True) for word in words["common"]]
    return write_tables(
        out_dir, passages=passages, word_vectors=vectors, lexicon=lexicon
    )
