"""Weak supervision: generate labelled training data from an unannotated corpus.

Synthetic names and numbers are injected into a sample of the corpus. Each entity gets one mention that is
identifiable by a cue or pattern, plus further mentions without one. Similar-looking non-PII strings are
added as hard negatives, and the original corpus words also serve as negative examples. All injected values
are randomly generated and refer to no real person.
"""

import random
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txrisk.functions.draws import SEED
from txrisk.llm.pii.features import CUES
from txrisk.llm.pii.patterns import Span, is_card
from txrisk.llm.rows import bounded_sample, map_rows, text_or_empty

# (prefix, surface form, label), where the label is None for non-PII.
Mention = tuple[str, str, str | None]


def build_weak_labels(
    docs: DataFrame, *, text_col: str = "text", n_texts: int = 128, seed: int = SEED
) -> DataFrame:
    """Build (text, spans) rows from up to ``n_texts`` full corpus texts, plus ``4 * n_texts`` purely synthetic ones."""
    sampled_df = bounded_sample(
        docs.select(text_or_empty(text_col).alias("text")), n_texts, seed
    ).withColumn("id", lit(-1))
    empty_texts_df = docs.sparkSession.range(0, 4 * n_texts, 1, 1).withColumn(
        "text", lit("")
    )

    def generate_examples(rows: Iterator[tuple]) -> Iterator[tuple[str, list[Span]]]:
        for text, row_id in rows:
            yield inject_mentions(
                text, random.Random(f"{seed} {row_id} {zlib.crc32(text.encode())}")
            )

    schema_ddl = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return map_rows(
        sampled_df.unionByName(empty_texts_df), generate_examples, schema_ddl
    )


def inject_mentions(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert synthetic mentions at random word boundaries, and return the new text with its PII spans."""
    generators = rng.choices(
        (
            _generate_person_mentions,
            _generate_person_mentions,
            _generate_phone_mentions,
            _generate_card_mentions,
            _generate_hard_negatives,
            _generate_hard_negatives,
        ),
        k=3,
    )
    mentions = [mention for generate in generators for mention in generate(rng)]
    rng.shuffle(mentions)
    words = text.split(" ")
    insert_positions = sorted(rng.choices(range(len(words) + 1), k=len(mentions)))

    result, spans = "", []
    for (prefix, surface, label), prev_position, position in zip(
        mentions, [0, *insert_positions], insert_positions
    ):
        result += " ".join(
            [
                *words[prev_position:position],
                _random_word(rng),
                *filter(None, [prefix]),
                "",
            ]
        )
        if label:
            spans.append(Span(label, len(result), len(result) + len(surface)))
        result += f"{surface} {_random_word(rng)} "
    return result + " ".join(words[insert_positions[-1] :]), spans


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _random_digits(rng: random.Random, count: int) -> str:
    return "".join(rng.choices("0123456789", k=count))


def _generate_person_mentions(rng: random.Random) -> list[Mention]:
    first_name = _random_word(rng)
    last_name = _random_word(rng)
    apply_case = rng.choice((str.title, str.title, str.title, str.upper))
    full_name = apply_case(f"{first_name} {last_name}")
    if rng.random() < 0.35:
        local_part = (
            first_name
            + rng.choice("._")
            + last_name
            + _random_digits(rng, rng.randint(0, 2))
        )
        identifying_mentions = [
            ("", f"{local_part}@example.org", "email"),
            ("", local_part, "email"),
        ]
    else:
        full_name = rng.choice((full_name, full_name, apply_case(last_name)))
        identifying_mentions = [
            (rng.choice(CUES["name"]).capitalize(), full_name, "name")
        ]
    repeated_names = rng.choices((full_name, *full_name.split()), k=rng.randint(0, 4))
    return identifying_mentions + [
        (rng.choice(("", "", "", "", "then, and. Then")), name, "name")
        for name in repeated_names
    ]


def _generate_phone_mentions(rng: random.Random) -> list[Mention]:
    area = _random_digits(rng, 3)
    exchange = _random_digits(rng, 3)
    line = _random_digits(rng, 4)
    forms = (
        f"{area}-{exchange}-{line}",
        area + exchange + line,
        f"{exchange} {line}",
        exchange + line,
    )
    identifying_mentions = (
        ("", f"+{rng.randint(1, 99)} {area} {exchange} {line}", "phone"),
        ("", f"({area}) {exchange}-{line}", "phone"),
        (rng.choice(CUES["phone"]), rng.choice(forms), "phone"),
    )
    return [
        rng.choice(identifying_mentions),
        *(("", form, "phone") for form in rng.choices(forms, k=rng.randint(0, 2))),
    ]


def _generate_card_mentions(rng: random.Random) -> list[Mention]:
    payload = _random_digits(rng, 15)
    card_number = next(
        payload + check_digit
        for check_digit in "0123456789"
        if is_card(payload + check_digit)
    )
    dotted = ".".join(card_number[start : start + 4] for start in range(0, 16, 4))
    if rng.random() < 0.3:
        return [
            (
                rng.choice(CUES["card"]),
                rng.choice((card_number[-4:], _random_digits(rng, 16))),
                "card",
            )
        ]
    variants = rng.sample(
        (card_number[-4:], _random_digits(rng, 2) + card_number[2:], dotted),
        k=rng.randint(0, 2),
    )
    return [
        ("", surface, "card")
        for surface in (rng.choice((card_number, card_number, dotted)), *variants)
    ]


def _generate_hard_negatives(rng: random.Random) -> list[Mention]:
    forms = (
        *(_random_digits(rng, rng.randint(1, 24)) for _ in range(3)),
        "-".join(
            _random_digits(rng, rng.randint(1, 4)) for _ in range(rng.randint(2, 4))
        ),
        f"+{_random_digits(rng, rng.randint(1, 6))}",
        f"({_random_digits(rng, 1)}) {_random_digits(rng, rng.randint(1, 4))}",
        f"{_random_word(rng)} {_random_word(rng)}".title(),
        _random_word(rng).title(),
        _random_word(rng).upper(),
        _random_word(rng).title() + _random_word(rng).title(),
        f"{_random_word(rng)}.{_random_word(rng)}",
    )
    return [
        ("", form, None)
        for form in rng.sample(forms, 5)
        if not is_card(form)
        for _ in range(rng.randint(1, 3))
    ]
