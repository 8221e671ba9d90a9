"""Small test corpora. All texts, languages and labels in this directory are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadcheck.runtime import create_small_df
from tests.support import write_parquet_file

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tan", "su", "ri", "nok"],
    "bb": ["sch", "ü", "ber", "ung", "eit", "pf", "en"],
    "cc": ["да", "ро", "ви", "жен", "ск", "ой", "ль"],
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random text that shares no long passage with text from a different seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in a text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows with optional language and source."""
    return create_small_df(spark, _pad_rows(rows), DOCUMENTS_SCHEMA)


def write_documents_table(data_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write document rows to the ``documents`` table in ``data_dir`` for use by the built-in queries."""
    write_parquet_file(
        data_dir / "documents.parquet", _pad_rows(rows), DOCUMENTS_SCHEMA
    )
    return str(data_dir)


def sha256(text: str | bytes) -> str:
    """Return the SHA-256 hex digest of bytes or UTF-8 encoded text."""
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _pad_rows(rows: Iterable[Sequence]) -> list[tuple]:
    padded = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return [(*row, row[1] and len(row[1]) or 0) for row in padded]


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "aa", ""),
    (902, " \t\r\n\x0b\x0c", None, "web"),
    (903, "12 345 ?!", "aa", None),
    (904, "One", "aa", "web"),
    (905, "ONE", "bb", "web"),
    (906, "no break 🚗 é \x00 İstanbul", "aa", "é"),
    (907, "x" * 3000, "aa", "web"),
    (908, "ab" * 700 + " end", "aa", "web"),
    (909, generate_text(909, 60_000), "aa", "books"),
    *[(910, generate_text(910, 80), "aa", "web")] * 3,
    (911, generate_text(911, 70), "aa", "web"),
    (911, generate_text(912, 70, "cc"), "cc", "web"),
    (None, generate_text(913, 70), "aa", "web"),
    (None, generate_text(914, 70, "bb"), "bb", None),
    (None, None, None, None),
    (-(2**62), generate_text(915, 50), "aa", "web"),
    (2**63 - 1, generate_text(915, 50), "aa", "web"),
]
