"""Test byte-level BPE against the tiktoken and tokenizers reference implementations."""

import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quirelab.llm import bpe, queries
from quirelab.llm.texts import from_binary
from quirelab.session import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_random_text

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def rank_file():
    return bpe.resolve_vocabulary_path(queries.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(rank_file):
    return bpe.Encoder(bpe.load_vocabulary(rank_file))


@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.text("  \n\t\r\x1c\x85\xa0   　'stlaé1.—«漢あ🙂", max_size=30), max_size=5
    )
)
def test_word_by_word_encoding_matches_whole_text_encoding(
    encoder, expected_ids, texts
):
    actual = encoder.encode(from_binary(pa.array(texts, pa.string())))
    assert actual.to_arrow().to_pylist() == [expected_ids(text) for text in texts]


def test_full_cache_does_not_change_token_ids(encoder, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    for text in (
        generate_random_text(1, 50),
        generate_random_text(2, 50),
        generate_random_text(1, 60),
    ):
        assert encoder.encode(
            from_binary(pa.array([text]))
        ).values.tolist() == expected_ids(text)


def test_corpus_round_trip(spark, corpus, corpus_texts, expected_ids):
    expected = []
    for doc_id, text in corpus_texts:
        ids = np.array(expected_ids(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, corpus).collect())
    ) == sorted(expected)


def test_edge_case_ids_and_offsets_match_reference_tokenizer(spark):
    path = bpe.resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    texts = [*EDGE_CASE_TEXTS, generate_random_text(0, 2000) * 200]
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    docs = documents(spark, [*enumerate(texts), (4, "x"), (None, "x")])
    encoded = bpe.encode_texts(docs, path)
    rows = bpe.decode_ids(encoded, path, encoded.columns).toArrow().to_pylist()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "x" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        expected = reference_tokenizer.encode(text, add_special_tokens=False)
        assert (row["ids"], list(zip(row["starts"], row["ends"]))) == (
            expected.ids,
            expected.offsets,
        )
        assert row["text"] == text
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), path), path).collect() == []


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, rank_file, expected_ids
):
    ids = expected_ids("a𐍈")
    assert len(ids) > 2
    df = create_small_table(
        spark,
        enumerate([ids, ids[:-1], [-1, 10**6, None], None]),
        "doc_id int, ids array<int>",
    )
    complete, truncated, unknown, missing = sorted(
        bpe.decode_ids(df, rank_file).collect()
    )
    assert (complete.text, truncated.text, unknown.text, missing.text) == (
        "a𐍈",
        "a�",
        "���",
        "",
    )
    assert complete.bytes.startswith(truncated.bytes) and len(truncated.bytes) > 1


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(bpe.resolve_vocabulary_path("word_bpe_49k.json"))
