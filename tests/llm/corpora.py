"""Small synthetic corpora for the tests."""

import hashlib
import random
import re
from collections import Counter

from leadmart.operators.sizing import create_local_df
from leadmart.session import temporary_setting

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc text_hash keep_bitmap spans kept fingerprint copy_no line_no bucket language identity"
    " n_rows last_epoch rest with.dot"
).split()

_SYLLABLES = {
    "en": "th an er on re in ed nd ha at en es or".split(),
    "de": "sch ein ung ge ver ch be keit zu au ä ß".split(),
}


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    vocab_rng = random.Random(lang)
    text_rng = random.Random(seed)
    lengths = [1 + rank.bit_length() // 3 for rank in range(800)]
    vocab = [
        "".join(vocab_rng.choices(_SYLLABLES[lang], k=length)) for length in lengths
    ]
    words = text_rng.choices(
        vocab, [1 / (rank + 5) for rank in range(len(vocab))], k=n_words
    )
    return " ".join(word + "." * (text_rng.random() < 0.1) for word in words)


def make_edge_case_rows():
    """Return (id, text) rows covering edge cases.

    Includes null and duplicate ids, duplicate rows, and null, empty, blank, non-ASCII and very
    long texts.
    """
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (None, None),
        (None, generate_text("no id", 70)),
        (None, generate_text("no id either", 70)),
        (9003, generate_text("twice", 70)),
        (9003, generate_text("twice", 70)),
        (9003, generate_text("same id", 70)),
        (-1, "ÉCOLE École école\xa0x 漢字 🙂 \x00\x1c\x85 İ"),
        (9004, "\n".join(generate_text(f"long {line}", 2000) for line in range(10))),
    ]


def make_corpus(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) tuples with optional language and source."""
    padded_rows = [
        (*row, "en", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_local_df(spark, rows_with_length, DOCUMENTS_SCHEMA).coalesce(
        partitions
    )


def with_conflicting_columns(docs):
    """Add every column in `CONFLICTING_COLUMNS`, using its name as its value."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(docs, result, rows):
    """Assert that the result preserves the input schema and the conflicting columns' values."""
    assert result.dtypes == docs.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def small_batches(spark, batch_size=7):
    """Temporarily reduce the Arrow batch size so that groups span multiple batches."""
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size)
    )


def to_multiset(df, *columns):
    """Collect all or selected columns as a multiset of rows for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def sha256(data):
    """Return the SHA-256 hex digest of bytes or UTF-8 encoded text."""
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()
