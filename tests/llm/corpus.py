"""Synthetic test corpus with text in three artificial languages, plus edge-case rows."""

import random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so vi".split(),
    "bb": "sch ung ei ber ö keit en lo".split(),
    "cc": "eau é ment oi que ra ç ne".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "row_no",
    "origin",
    "size",
    "length",
    "ticket",
    "queue",
    "n_rows",
    "lanes",
    "digest",
    "a.b",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None
    source: str | None
    n_chars: int | None


def generate_text(language: str, n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice("      \n") for word in words).strip()


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> Doc:
    return Doc(doc_id, text, lang, source, None if text is None else len(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


_SOURCES = ("web", "web", "Books", "éditions", "news", None)
_REGULAR_DOCS = [
    make_doc(
        doc_id,
        generate_text(language, 20 + 7 * doc_id, doc_id),
        language,
        _SOURCES[doc_id % len(_SOURCES)],
    )
    for doc_id, language in enumerate(
        [language for language in SYLLABLES for _ in range(16)]
    )
]
EDGE_CASE_DOCS = [
    *_REGULAR_DOCS,
    make_doc(100, None),
    make_doc(101, ""),
    make_doc(102, " \t\r\n\x0b\x0c"),
    make_doc(103, "12 345 !?"),
    make_doc(104, "KA", lang=None),
    make_doc(105, generate_text("bb", 40_000, 105), "bb"),
    make_doc(106, _REGULAR_DOCS[40].text, "cc"),
    make_doc(107, _REGULAR_DOCS[47].text + " ra", "cc"),
    make_doc(108, "ka lo \U0001f600 İÉ\x00mi tu", lang=None),
    make_doc(-(2**63), generate_text("aa", 30, 109)),
    make_doc(2**63 - 1, generate_text("cc", 30, 110), None),
    make_doc(7, generate_text("aa", 25, 200)),
    make_doc(None, generate_text("bb", 25, 201), "bb"),
    make_doc(None, None, None, None),
    *[_REGULAR_DOCS[3]] * 30,
]
