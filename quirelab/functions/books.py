"""Column expressions that turn a book file into clean text, and text into passages."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from quirelab.functions.arrays import bind_once, integer_divide
from quirelab.functions.catalog import WORK_PREFIX

# Prefixes of the lines that end a file's header and start its footer.
START_MARKER = "*** START OF"
END_MARKER = "*** END OF"

# Fraction trimmed from each end of a book to exclude tables of contents, prefaces and indexes from samples.
MARGIN_FRACTION = Fraction(1, 10)


def work_id_from_file_name(file_name: Column) -> Column:
    """Extract the work id from a file name such as ``WK12_text.txt``; null if the name does not match."""
    return F.nullif(
        F.regexp_extract(file_name, rf"\A({WORK_PREFIX}[0-9]+)_text\.txt\z", 1),
        F.lit(""),
    )


def read_failure_reason(raw_bytes: Column) -> Column:
    """Return the reason a file is unreadable (``missing`` or ``invalid``); null if it is valid UTF-8."""
    return F.when(raw_bytes.isNull(), "missing").when(
        ~F.is_valid_utf8(raw_bytes.cast("string")), "invalid"
    )


def decode_book(raw_bytes: Column) -> Column:
    """Decode UTF-8 bytes, strip the byte order mark and normalise line endings to LF; null if malformed."""
    text = F.try_validate_utf8(raw_bytes.cast("string"))
    without_bom = bind_once(
        text,
        lambda t: F.when(t.startswith("\ufeff"), F.substr(t, F.lit(2))).otherwise(t),
    )
    # \R matches CRLF, LF, CR, VT, FF, NEL, or the line or paragraph separator.
    return F.regexp_replace(without_bom, r"\R", "\n")


def strip_boilerplate(
    text: Column, start_marker: str = START_MARKER, end_marker: str = END_MARKER
) -> Column:
    """Extract the text between the first start marker line and the next end marker line. Either may be absent."""
    parts = F.split(F.concat(F.lit("\n"), text), rf"\n\Q{start_marker}\E[^\n]*", 2)
    body = F.substring_index(F.element_at(parts, -1), f"\n{end_marker}", 1)
    return F.btrim(body, F.lit(" \t\n"))


def count_lines(text: Column) -> Column:
    """Count the lines in LF-separated text; 0 if it is empty."""
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return F.when(text == "", 0).otherwise(newline_count + 1)


def middle_span(
    size: Column, margin: Fraction = MARGIN_FRACTION
) -> tuple[Column, Column]:
    """Return the zero-based start and the length of the span left after trimming both margins from ``size`` items."""
    size = size.cast("bigint")
    start = integer_divide(size * margin.numerator, margin.denominator)
    stop = integer_divide(
        size * (margin.denominator - margin.numerator), margin.denominator
    )
    return start.cast("int"), (stop - start).cast("int")


def trim_characters(text: Column, margin: Fraction = MARGIN_FRACTION) -> Column:
    """Trim a ``margin`` fraction of the characters from each end and replace newlines with spaces."""

    def extract_middle(size: Column) -> Column:
        start, length = middle_span(size, margin)
        return F.substring(text, start + 1, length)

    return F.replace(bind_once(F.length(text), extract_middle), F.lit("\n"), F.lit(" "))


def count_chunks(
    lines: Column, length: int, margin: Fraction = MARGIN_FRACTION
) -> Column:
    """Count the complete chunks of ``length`` lines that fit between the margins."""
    return integer_divide(middle_span(F.size(lines), margin)[1], length).cast("int")


def extract_chunks(
    lines: Column,
    chunk_numbers: Column,
    length: int,
    margin: Fraction = MARGIN_FRACTION,
) -> Column:
    """Extract the given chunks of a book as an array of structs.

    ``start_line`` is the chunk's actual first line. ``text_lines`` is the offset that identifies a passage
    in stored datasets, and includes both margins.
    """
    start, span_length = middle_span(F.size(lines), margin)
    return F.transform(
        chunk_numbers,
        lambda chunk_no: F.struct(
            chunk_no.alias("chunk_no"),
            (start + chunk_no * length).alias("start_line"),
            (F.size(lines) - span_length + chunk_no * length).alias("text_lines"),
            F.slice(lines, start + chunk_no * length + 1, length).alias("excerpt"),
        ),
    )
