"""Feature extraction and graph construction for the skip-chain CRF.

Pattern matches become tokens with a fixed label. Numbers, capitalised words and usernames become
candidate tokens whose label is predicted. All remaining words are implicitly 'other'; they get no node and
only serve as cues for the following token. Chain edges link adjacent words. Skip edges link each repeated
token to its first mention, and first mentions to similar tokens, so the edge count is linear in text length.
"""

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from txrisk.llm.pii.crf import Graph, Weights
from txrisk.llm.pii.patterns import PII_KINDS, Span, extract_digits, is_card

LABELS = ("other", *PII_KINDS, "name")

# Words and phrases that typically precede PII, in English, German, French and Spanish.
CUES = {
    "name": (
        *(
            "mr",
            "mr.",
            "mrs",
            "mrs.",
            "ms",
            "ms.",
            "dr",
            "dr.",
            "prof.",
            "dear",
            "name is",
            "signed by",
        ),
        *("herr", "frau", "monsieur", "madame", "señor", "señora", "sr.", "sra."),
    ),
    "phone": (
        "phone",
        "tel",
        "tel.",
        "mobile",
        "fax",
        "dial",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "ending in",
        "kreditkarte",
        "tarjeta",
    ),
}

CHAIN, SAME_TOKEN, SAME_SUBSCRIBER, SAME_CARD_END, PART_OF_MAILBOX, WHOLE_MAILBOX = (
    EDGE_TYPES
) = range(6)

# Inclusive upper bounds for bucketing numbers by digit count.
_NUMBER_LENGTHS = (3, 4, 6, 8, 12, 19)
_NUMBER_FORMS = ("bare", "grouped", "dialled")
_FEATURES = (
    "none",
    *("word", "handle", "number", "valid card"),
    *(
        f"{case} {usage}"
        for case in ("title", "upper", "mixed")
        for usage in ("common", "proper")
    ),
    *(
        f"{form} {length_bucket}"
        for form in _NUMBER_FORMS
        for length_bucket in range(len(_NUMBER_LENGTHS) + 1)
    ),
    *(f"after {kind} cue" for kind in CUES),
)
_FEATURE_INDEX = {name: index for index, name in enumerate(_FEATURES)}
_CUE_FEATURE_INDEX = {
    phrase: _FEATURE_INDEX[f"after {kind} cue"]
    for kind, phrases in CUES.items()
    for phrase in phrases
}
_CUE_WINDOW_CHARS = 24

_ALLOWED_LABELS = {
    "word": ("other", "name"),
    "handle": ("other", "email"),
    "number": ("other", "card", "phone"),
    **{kind: (kind,) for kind in PII_KINDS},
}
_LABEL_BITS = {
    token_type: sum(1 << LABELS.index(label) for label in labels)
    for token_type, labels in _ALLOWED_LABELS.items()
}

# Uppercase letters of the Latin, Greek, Cyrillic and Armenian scripts.
_CAPITALS = "".join(filter(str.isupper, map(chr, range(0x2000))))

# Matching the first character separately lets the regex engine skip lowercase text quickly.
_WORD_OR_NUMBER = rf"""[{_CAPITALS}0-9+(] (?<!\w.) (?:
    (?<=[^0-9+(]) (?P<word> \w*+ )
  | (?P<number> [0-9]{{7,}}+
              | (?:(?<=[0-9])|[0-9]) [0-9]*+ (?: (?:[ .-]|[ ]?\(|\)[ ]?) [0-9]{{1,7}}+ (?!\w) )*+ ) (?!\w)
)"""
_HANDLE = r"(?<![\w.]) (?P<handle> [a-z]++ (?:[._]?[a-z0-9]++)++ )"
_TOKEN = re.compile(_WORD_OR_NUMBER, re.VERBOSE)
_TOKEN_OR_HANDLE = re.compile(f"{_WORD_OR_NUMBER} | {_HANDLE}", re.VERBOSE)
_NAME_PART = re.compile(r"[a-z]{3,}")
_SUBSCRIBER_DIGITS = 7
_CARD_END_DIGITS = 4


def init_weights() -> Weights:
    return Weights(
        np.zeros((len(LABELS), len(_FEATURES))),
        np.zeros((len(EDGE_TYPES), len(LABELS), len(LABELS))),
    )


class GraphBuilder:
    """Batches the tokens and edges of multiple texts into one graph, with no edges between texts."""

    _FIELDS = (
        "text_no",
        "start",
        "end",
        "label_bits",
        "first_mention",
        "sort",
        "shape",
        "cue",
    )

    def __init__(self):
        self.n_texts = self.n_tokens = 0
        self._tokens, self._edges = array("i"), array("i")

    def add(self, text: str, pattern_spans: Sequence[Span]) -> None:
        """Add a text and its pattern matches. Words that also occur in lowercase are not linked to email addresses."""
        first_mentions: dict[str, int] = {}
        anchors: dict[tuple[int, str], int] = {}
        for span in pattern_spans:
            self._add_match(span, text[span.start : span.end], first_mentions, anchors)

        words = _unique_words(text)
        prev_word_end = None
        for match in _find_candidate_tokens(text, pattern_spans):
            token_type, surface, (start, end) = match.lastgroup, match[0], match.span()
            key = extract_digits(surface) if token_type == "number" else surface.lower()
            if key in _CUE_FEATURE_INDEX:
                continue
            token_idx = self.n_tokens
            first_mention = first_mentions.setdefault(key, token_idx)
            if first_mention != token_idx:
                self._edges.extend((first_mention, token_idx, SAME_TOKEN))
            elif token_type != "word" or (anchors and key not in words):
                self._link_similar(token_idx, token_type, key, anchors)
            if token_type == "word":
                if prev_word_end == start - 1 and text[prev_word_end] in " -":
                    self._edges.extend((token_idx - 1, token_idx, CHAIN))
                prev_word_end = end
            features = (
                _FEATURE_INDEX[token_type],
                _FEATURE_INDEX[_token_shape(token_type, surface, key, words)],
                _find_preceding_cue(text, start),
            )
            self._add_token(start, end, token_type, first_mention, features)
        self.n_texts += 1

    def _add_match(
        self, span: Span, surface: str, first_mentions: dict, anchors: dict
    ) -> None:
        if span.kind == "email":
            local_part = surface.partition("@")[0].lower()
            anchors.setdefault((WHOLE_MAILBOX, local_part), self.n_tokens)
            for name_part in _NAME_PART.findall(local_part):
                anchors.setdefault((PART_OF_MAILBOX, name_part), self.n_tokens)
        elif span.kind != "ip":
            first_mentions.setdefault(extract_digits(surface), self.n_tokens)
            _register_number_anchors(self.n_tokens, extract_digits(surface), anchors)
        self._add_token(span.start, span.end, span.kind, self.n_tokens, (0, 0, 0))

    def _add_token(
        self,
        start: int,
        end: int,
        token_type: str,
        first_mention: int,
        features: tuple[int, int, int],
    ) -> None:
        self._tokens.extend(
            (
                self.n_texts,
                start,
                end,
                _LABEL_BITS[token_type],
                first_mention,
                *features,
            )
        )
        self.n_tokens += 1

    def _link_similar(
        self, token_idx: int, token_type: str, key: str, anchors: dict
    ) -> None:
        if token_type == "number":
            anchor_key = (
                SAME_CARD_END if len(key) == _CARD_END_DIGITS else SAME_SUBSCRIBER,
                key[-_SUBSCRIBER_DIGITS:],
            )
        else:
            anchor_key = (
                PART_OF_MAILBOX if token_type == "word" else WHOLE_MAILBOX,
                key,
            )
        if anchor_key in anchors:
            self._edges.extend((anchors[anchor_key], token_idx, anchor_key[0]))
        if token_type == "number":
            _register_number_anchors(token_idx, key, anchors)

    def field(self, name: str) -> np.ndarray:
        """Return the named field, such as ``text_no``, ``start`` or ``end``, for every token."""
        return np.asarray(self._tokens)[
            self._FIELDS.index(name) :: len(self._FIELDS)
        ].astype(np.intp)

    def graph(self) -> Graph:
        """Build the graph. Type and shape features are weighted by 1 / mention count; cues get full weight."""
        first_mention = self.field("first_mention")
        cue = self.field("cue")
        mention_weight = 1 / np.bincount(first_mention)[first_mention]
        features = np.stack([self.field("sort"), self.field("shape"), cue])
        return Graph(
            features=features,
            values=np.stack(
                [mention_weight, mention_weight, np.ones_like(mention_weight)]
            )
            * (features > 0),
            allowed=(
                self.field("label_bits") >> np.arange(len(LABELS))[:, None] & 1
            ).astype(bool),
            edges=np.asarray(self._edges).reshape(-1, 3).T.astype(np.intp, order="C"),
        )


def _register_number_anchors(token_idx: int, digits: str, anchors: dict) -> None:
    if len(digits) >= _SUBSCRIBER_DIGITS:
        anchors.setdefault((SAME_SUBSCRIBER, digits[-_SUBSCRIBER_DIGITS:]), token_idx)
        if is_card(digits):
            anchors.setdefault((SAME_CARD_END, digits[-_CARD_END_DIGITS:]), token_idx)


def _find_candidate_tokens(
    text: str, pattern_spans: Sequence[Span]
) -> Iterator[re.Match]:
    """Yield the tokens outside pattern matches. Usernames are only detectable in texts with an email address."""
    pattern = (
        _TOKEN_OR_HANDLE
        if any(span.kind == "email" for span in pattern_spans)
        else _TOKEN
    )
    position = 0
    for start, end in sorted((span.start, span.end) for span in pattern_spans):
        yield from pattern.finditer(text, position, start)
        position = max(position, end)
    yield from pattern.finditer(text, position)


def _unique_words(text: str) -> set[str]:
    for delimiter in (". ", ".\n", *",;:!?"):
        text = text.replace(delimiter, " ")
    return set(text.rstrip(".").split())


def _token_shape(token_type: str, surface: str, key: str, words: set[str]) -> str:
    """Return the token's shape feature name. A word is 'common' if it also occurs in lowercase in the same text."""
    if token_type == "word":
        case = (
            "upper" if surface.isupper() else "title" if surface.istitle() else "mixed"
        )
        return f"{case} common" if key in words else f"{case} proper"
    if token_type == "handle":
        return "none"
    if is_card(key):
        return "valid card"
    form = (
        "bare"
        if surface == key
        else "dialled" if surface[0] == "+" or ")" in surface else "grouped"
    )
    return f"{form} {bisect_left(_NUMBER_LENGTHS, len(key))}"


def _find_preceding_cue(text: str, start: int) -> int:
    prev_words = (
        text[max(0, start - _CUE_WINDOW_CHARS) : start]
        .lower()
        .rstrip(": ")
        .rsplit(None, 2)
    )
    return (
        (
            _CUE_FEATURE_INDEX.get(prev_words[-1])
            or _CUE_FEATURE_INDEX.get(" ".join(prev_words[-2:]), 0)
        )
        if prev_words
        else 0
    )
