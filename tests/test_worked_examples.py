"""Check jobs against hand-computed results on small synthetic tables covering ties, nulls and bin edges."""

import math

import pytest

from quirelab.plans import catalog, corpus, evaluation, vectors
from tests.libraries import make_passage, write_tables


def assert_rows(result_df, expected):
    def normalise_row(row):
        return repr(
            [
                round(float(value), 9) if isinstance(value, int | float) else value
                for value in row
            ]
        )

    assert sorted(map(normalise_row, result_df.collect())) == sorted(
        map(normalise_row, expected)
    )


GENERIC = [f"g{i}" for i in range(9)]


@pytest.fixture(scope="module")
def catalogs(tmp_path_factory):
    def make_work(work_no, *terms, languages="['en']"):
        subjects = "{" + ", ".join(f"'{term}'" for term in terms) + "}"
        return {
            "work_id": f"WK{work_no}",
            "languages": languages,
            "media_type": "Text",
            "subjects": subjects,
        }

    # The nine generic terms occur three times each. "Sea" and "War" occur twice; "Sea" wins the tie-break for rank 10.
    works = [
        make_work(1, *GENERIC, "War -- Sea", "etc."),
        make_work(2, *GENERIC, "Sea, War", "Ants"),
        make_work(3, *GENERIC),
        make_work(4, "..."),
        make_work(5, "War", "War", languages="['en', 'fr']"),
    ]
    feed = [
        (10, "Text", None, "en", None, "Sea -- Tales; Ships -- Sea ;", "Old;;Old"),
        (20, "Text", None, "en", None, "Sea -- Tales; Ships -- Sea ;", None),
        (30, "Text", None, "en", None, "A--B", None),
        (40, "Sound", None, "en", None, "A--B", "Loud"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("catalogs"),
        work_metadata=works * 2,
        catalog_feed=feed * 2,
        books=[
            (1, 10, 1, 5, None, 7),
            (2, 10, 1, 5, None, None),
            (3, 20, 1, 5, None, 7),
            (4, 40, 1, -1, None, 1),
        ]
        + [(5, None, 1, 5), (6, None, 2, 5)],
        authors=[(1, "Doe, Jane"), (2, "Various"), (3, "Doe, Jane"), (4, None)],
        book_authors=[
            *((book_id, 1) for book_id in range(1, 6)),
            (1, 1),
            (1, 2),
            (6, 99),
            (99, 3),
        ],
        titles=[(1, "b"), (1, "B"), (1, "b"), (1, None), (2, None), (99, "lost")],
    )


def test_ranked_and_top_subjects(spark, catalogs):
    expected_ranked = [
        ("WK1", ["War", "etc.", "Sea", *GENERIC], "War", "etc.", "Sea"),
        ("WK2", ["War", "Ants", "Sea", *GENERIC], "War", "Ants", "Sea"),
        ("WK3", GENERIC, "g0", "g1", "g2"),
        ("WK4", ["..."], "...", None, None),
    ]
    assert_rows(catalog.ranked_subjects(spark, catalogs), expected_ranked)
    expected_top = [
        ("War", 1, None, None, 2, 0, 0),
        ("g0", 2, None, None, 1, 0, 0),
        ("Ants", None, 1, None, 0, 1, 0),
        ("g1", None, 2, None, 0, 1, 0),
        ("Sea", None, None, 1, 0, 0, 2),
        ("g2", None, None, 2, 0, 0, 1),
    ]
    assert_rows(catalog.top_subjects(spark, catalogs), expected_top)


def test_wide_catalog_bibliographies_and_summary(spark, catalogs):
    first_book_rows = [
        (1, 10, *author, title)
        for author in [(1, "Doe, Jane"), (2, "Various")]
        for title in ("b", "B", None)
    ]
    other_books = [(2, 10), (3, 20), (4, 40), (5, None)]
    expected_wide = [
        *first_book_rows,
        *((*book, 1, "Doe, Jane", None) for book in other_books),
        (6, None, None, None, None),
    ]
    assert_rows(catalog.catalog_wide(spark, catalogs), expected_wide)
    titled_rows = [
        (1, "Doe, Jane", 1, 10, ["B", "b"]),
        (2, "Various", 1, 10, ["B", "b"]),
    ]
    untitled_rows = [(1, "Doe, Jane", *book, []) for book in other_books]
    assert_rows(
        catalog.author_bibliographies(spark, catalogs), titled_rows + untitled_rows
    )
    assert dict(catalog.catalog_summary(spark, catalogs).collect()) == {
        "english_books": 5,
        "author_names": 2,
        "authors_with_text": 2,
        "authors_with_5_texts": 0,
        "authors_with_50_books": 0,
        "named_with_5_books": 1,
        "ascii_with_exactly_5": 1,
    }


def test_headings_and_tags(spark, catalogs):
    ranked_books = [(1, 1, "B", 7), (2, 1, "b", 7), (3, 3, None, 7), (4, 2, None, None)]
    ranked_headings = [(1, "Sea -- Tales"), (2, "Ships -- Sea")]
    tied_rows = [
        (name, book_rank, rank, 3, *book)
        for rank, name in ranked_headings
        for book_rank, *book in ranked_books
    ]
    assert_rows(
        catalog.subject_top_downloads(spark, catalogs),
        [*tied_rows, ("A--B", 1, 3, 1, 4, None, 1)],
    )
    subjects = [
        ("Sea", 4, 2, 2),
        ("Tales", 2, 2, 1),
        ("Ships", 2, 2, 1),
        ("A--B", 1, 1, 1),
    ]
    tags = [*(("subject", *tag) for tag in subjects), ("shelf", "Old", 2, 1, 2)]
    assert_rows(catalog.tag_frequencies(spark, catalogs), tags)
    headings = [
        ("Sea -- Tales", True, False),
        ("Ships -- Sea", True, False),
        ("A--B", True, True),
    ]
    assert_rows(
        catalog.subject_inventory(spark, catalogs),
        [*headings, ("Ships", False, True), ("Sea", False, True)],
    )


@pytest.fixture(scope="module")
def texts(tmp_path_factory):
    """Write tables whose passages tokenise to: 1 (the, sea, sea, x), 2 (sea, sea, ox), 3 (sea) and 4 (no tokens)."""
    probabilities = [0, 0.1, 0.3, math.nextafter(0.3, 1), 1, None, 1.1]
    return write_tables(
        tmp_path_factory.mktemp("texts"),
        passages=[
            make_passage(2, "sea sea", "Ox", work_id="WK1", author_id=9, topic="a"),
            make_passage(
                1, "The sea,", "SEA x", author_id=10, topic="b", second_topic="a"
            ),
            make_passage(3, "sea", source_run="pool", author_id=10),
            make_passage(4, "..."),
        ],
        lexicon=[
            ("the", True, 1.0, 0.0),
            ("sea", False, -0.5, 0.75),
            ("ox", False, 1.0, None),
        ],
        word_vectors=[
            ("a", [0.0]),
            ("b", [1.0]),
            ("c", [-1.0]),
            ("d", [900.0]),
            ("ox", [2.0]),
            ("sea", [1.0]),
        ],
        model_scores=[
            (1, "run", "multiclass", "val", 1, [3.0, 3.0]),
            (2, "run", "multiclass", "test", 0, [1.0, 0.0]),
            (3, "run", "multiclass", "val", 0, [0.0, 1.0]),
            (4, "run", "multiclass", "val", 2, [0.0, 1.0]),
            (1, "groups", "clustering", "val", 5, [2.0, 2.0]),
            (2, "groups", "clustering", "test", 5, [0.0, 2.0]),
            (3, "groups", "clustering", "val", 6, [1.0]),
            (4, "groups", "clustering", "val", None, [1.0]),
            (5, "groups", "clustering", "val", 7, []),
            *(
                (i, "odds", "binary", "val", i % 2, None, probability)
                for i, probability in enumerate(probabilities)
            ),
        ]
        * 2,
    )


def test_tokens_and_top_words(spark, texts):
    tokens_df = corpus.cleaned_tokens(spark, texts).filter("passage_id in (1, 4)")
    assert_rows(
        tokens_df,
        [
            (
                1,
                "The sea  SEA x" + " " * 48,
                "the sea sea x" + " " * 48,
                4,
                3,
                4,
                1,
                ["sea", "sea", "x"],
            ),
            (4, " " * 52, " " * 49, 0, 0, 1, 3, []),
        ],
    )
    all_words = [
        ("all", 1, "sea", 5),
        ("all", 2, "ox", 1),
        ("all", 3, "the", 1),
        ("all", 4, "x", 1),
    ]
    content_words = [
        ("content", 1, "sea", 5),
        ("content", 2, "ox", 1),
        ("content", 3, "x", 1),
    ]
    assert_rows(corpus.top_words(spark, texts), all_words + content_words)


def test_profile_sentiment_and_prefix(spark, texts):
    expected_profile = [
        ("main", 3, 2, 2, 2, 2, 7, 4, 0, 4),
        ("pool", 1, 1, 1, 1, 0, 1, 1, 1, 1),
    ]
    assert_rows(corpus.corpus_profile(spark, texts), expected_profile)
    expected_sentiment = [
        (1, 3, 0, 0.5),
        (2, 2, -0.5, 0.75),
        (3, 1, -0.5, 0.75),
        (4, 0, 0, 0),
    ]
    assert_rows(corpus.passage_sentiment(spark, texts), expected_sentiment)
    # The texts have 62, 58, 52 and 52 characters, so the corpus has 227 including separators and its prefix has 68.
    expected_prefix = [
        (1, 0, "The sea, SEA x" + " " * 48, False),
        (2, 63, "sea s", True),
    ]
    assert_rows(corpus.corpus_prefix(spark, texts), expected_prefix)


def test_label_distribution_and_encoding(spark, texts):
    authors = [("author_id", "10", 2, 2, 2 / 3, 1), ("author_id", "9", 1, 1, 1 / 3, 2)]
    topics = [
        ("topic", "a", 1, 1, 0.5, 1),
        ("topic", "b", 1, 1, 0.5, 1),
        ("second_topic", "a", 1, 1, 1, 1),
    ]
    assert_rows(corpus.label_distribution(spark, texts), authors + topics)
    expected_codes = [
        (1, 1, 1, 0, [0, 1]),
        (2, 0, 0, 1, [1, 0]),
        (3, 1, None, None, None),
        (4, None, None, None, None),
    ]
    assert_rows(corpus.label_codes(spark, texts), expected_codes)


def test_attention_weights(spark, texts):
    e = math.e
    sea_weights = (1 / 3, 1 / (2 + e), e / (2 * e + 1), 0)
    ox_weights = (1 / 3, e / (2 + e), 1 / (2 * e + 1), 1)
    uniform_rows = [
        (1, 1, "sea", *[0.5] * 4),
        (1, 2, "sea", *[0.5] * 4),
        (3, 0, "sea", *[1] * 4),
    ]
    mixed_token_rows = [
        (2, 0, "sea", *sea_weights),
        (2, 1, "sea", *sea_weights),
        (2, 2, "ox", *ox_weights),
    ]
    assert_rows(
        vectors.attention_weights(spark, texts), uniform_rows + mixed_token_rows
    )


def test_evaluation_of_logged_scores(spark, texts):
    crosstab_cells = [
        (5, 0, 1, 2, 2),
        (5, 1, 1, 2, 1),
        (6, 0, 1, 1, 2),
        (6, 1, None, 1, 1),
    ]
    assert_rows(
        evaluation.cluster_crosstab(spark, texts),
        [("groups", *cell) for cell in crosstab_cells],
    )
    bins = [(0, 2, 0.05, 0.5), (2, 1, 0.3, 0), (3, 1, 0.3, 1), (9, 1, 1, 0)]
    assert_rows(
        evaluation.calibration_table(spark, texts),
        [("odds", "val", *row) for row in bins],
    )
    first_passage_rows = [
        ("run", 1, rank, 1, 0, word, 1, 1, 0, 1)
        for rank, word in enumerate(["The", "sea,", "SEA", "x"], 1)
    ]
    assert_rows(
        evaluation.error_word_contrast(spark, texts),
        [*first_passage_rows, ("run", 3, 1, 0, 1, "sea", 1, 3, 0, 3)],
    )


def test_seed_works(spark, tmp_path):
    def make_work(work_no, author, *terms, **overrides):
        subjects = (
            "{" + ", ".join(f"'{term}'" for term in [*GENERIC, "g9", *terms]) + "}"
        )
        defaults = {
            "languages": "['en']",
            "media_type": "Text",
            "birth_year": 1,
            "death_year": 2,
            "subjects": subjects,
        }
        return defaults | {"work_id": f"WK{work_no}", "author": author} | overrides

    works = [make_work(i, "Ann", "Sea") for i in range(4)] + [
        make_work(4, "Ann", "War -- Sea")
    ]
    # Each author below has four valid works and one excluded: duplicate, null death year, French or invalid subject.
    invalid_cases = {
        "Bob": {},
        "Cy": {"death_year": None},
        "Di": {"languages": "['fr']"},
        "Ed": {"subjects": "{'etc.'}"},
    }
    for author_no, (author, invalid_fields) in enumerate(invalid_cases.items(), 1):
        works += [make_work(10 * author_no + i, author, "Sea") for i in range(4)]
        works += [
            make_work(
                10 * author_no + (4 if invalid_fields else 0),
                author,
                "Sea",
                **invalid_fields,
            )
        ]
    # Only 19 top subjects are kept besides "Sea", so Flo's twentieth work is filtered out.
    works += [make_work(100 + i, "Flo", f"t{i:02d}") for i in range(20)]
    seeds_df = catalog.seed_works(spark, write_tables(tmp_path, work_metadata=works))
    expected = [(f"WK{i}", "Ann", "Sea", "g0", "g1") for i in range(4)] + [
        ("WK4", "Ann", "Sea", "War", "g0")
    ]
    expected += [(f"WK{100 + i}", "Flo", f"t{i:02d}", "g0", "g1") for i in range(19)]
    assert_rows(
        seeds_df.select("work_id", "author", "sub_a", "sub_b", "sub_c"), expected
    )


def test_shelf_counts(spark, tmp_path):
    language_shelf_pairs = [
        (1, "Sea"),
        (1, "Sea"),
        (1, "sea"),
        (1, None),
        (1, ""),
        (2, "Mer"),
        (None, "Sea"),
    ]
    books = [
        (book_id, 7, language, None, shelf)
        for book_id, (language, shelf) in enumerate(language_shelf_pairs)
    ]
    counts_df = catalog.shelf_counts(
        spark,
        write_tables(tmp_path, books=books, authors=[], book_authors=[], titles=[]),
    )
    assert_rows(
        counts_df, [("Sea", 2, 0.4), ("sea", 1, 0.2), (None, 1, 0.2), ("", 1, 0.2)]
    )


def test_error_centroid_similarity(spark, tmp_path):
    texts = {1: "east", 2: "north", 3: "north north", 4: "unknown", 5: "zero"}
    predictions = [
        (1, 0, [2, 2, 0]),
        (2, 0, [0, 1, 0]),
        (3, 1, [0, 0, 1]),
        (4, 2, [0, 0, 1]),
        (5, 1, [1, 0, 0]),
    ]
    word_vectors = {"east": [1, 0], "north": [0, 1], "zero": [0, 0]}
    data_dir = write_tables(
        tmp_path,
        passages=[make_passage(passage_id, text) for passage_id, text in texts.items()],
        word_vectors=[
            (word, vector + [0] * 98) for word, vector in word_vectors.items()
        ],
        model_scores=[
            (passage_id, "run", "multiclass", "val", *scores)
            for passage_id, *scores in predictions
        ]
        * 2,
    )
    cos_45 = math.sqrt(0.5)
    expected = [
        (1, 0, 0, cos_45, None),
        (2, 0, 1, cos_45, 1),
        (3, 1, 2, 1, None),
        (5, 1, 0, 0, 0),
    ]
    assert_rows(
        evaluation.error_centroid_similarity(spark, data_dir).drop("run_name"), expected
    )


def test_cluster_alignment_kappas(spark, tmp_path):
    crosstab = {(0, 0): 2, (1, 0): 4, (1, 1): 1, (2, 2): 3}
    rows = [
        (label, [cluster == k for k in range(3)])
        for (label, cluster), n in crosstab.items()
        for _ in range(n)
    ]
    scores = [
        (i, "run", "clustering", "val", label, [*map(float, one_hot)])
        for i, (label, one_hot) in enumerate(rows)
    ]
    # Top cluster per label: 5 of 10 correct, chance agreement (2 * 6 + 3 * 3) / 100.
    # Majority label per cluster: 8 of 10 correct, chance agreement (5 * 7 + 3 * 3) / 100.
    kappas = (0.5 - 0.21) / 0.79, (0.8 - 0.44) / 0.56
    aligned_df = evaluation.cluster_alignment(
        spark, write_tables(tmp_path, model_scores=scores)
    )
    assert_rows(
        aligned_df.drop("run_name"),
        [(0, 6, 0, 1, *kappas), (1, 1, -1, 1, *kappas), (2, 3, 2, 2, *kappas)],
    )
