"""Train the skip-chain CRF on Spark and use it to detect and redact PII.

Pattern matches are always kept. The CRF adds PII that can only be recognised from document context: a
name that is introduced once and then repeated without a cue, or that appears in an email address; a
phone number repeated without its country code; the last digits of a card number.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, pmod, struct, xxhash64

from txrisk.llm.pii import crf
from txrisk.llm.pii.features import CHAIN, LABELS, GraphBuilder, init_weights
from txrisk.llm.pii.patterns import Span, find_pattern_spans
from txrisk.llm.rows import quoted_col, text_or_empty, with_struct_fields

_MAX_BATCH_TOKENS = 1 << 15
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)

# The pattern matches and the additional CRF-predicted spans for one text.
DetectedSpans = tuple[list[Span], list[Span]]


def fit_detector(labelled_df: DataFrame, n_shards: int = 4) -> crf.Weights:
    """Train the CRF by parameter mixing on (text, spans) rows, where each span has a kind, start and end.

    Each of ``n_shards`` tasks trains on its shard in memory, and the weights are averaged (Mann et al.,
    "Efficient Large-Scale Distributed Training of Conditional Maximum Entropy Models", 2009). Empty input
    gives zero weights, so the detector returns only pattern matches.
    """
    initial_weights = init_weights()

    def fit_shard(shard: pa.Table) -> pa.Table:
        builder = GraphBuilder()
        shard = shard.sort_by("text")
        for text in shard["text"].to_pylist():
            builder.add(text, find_pattern_spans(text))
        graph = builder.graph()
        weights = crf.train(
            graph,
            _spans_to_token_labels(builder, graph, shard["spans"].to_pylist()),
            initial_weights,
        )
        return pa.table(
            {"unary": [weights.unary.ravel()], "pairwise": [weights.pairwise.ravel()]}
        )

    shard_id = pmod(xxhash64("text"), n_shards).alias("shard")
    sharded_df = labelled_df.select(
        text_or_empty("text").alias("text"), "spans", shard_id
    )
    grouped = sharded_df.repartition(4 * n_shards, "shard").groupBy("shard")
    shard_weights = sorted(
        grouped.applyInArrow(
            fit_shard, "unary array<double>, pairwise array<double>"
        ).collect()
    )
    if not shard_weights:
        return initial_weights
    unary, pairwise = (np.mean(param, axis=0) for param in zip(*shard_weights))
    return crf.Weights(
        unary.reshape(initial_weights.unary.shape),
        pairwise.reshape(initial_weights.pairwise.shape),
    )


def _spans_to_token_labels(
    builder: GraphBuilder, graph: crf.Graph, spans: Sequence[list[dict] | None]
) -> np.ndarray:
    """Label each token with the kind of an overlapping span if allowed, otherwise with its first allowed label."""
    text_indices, starts, ends = (
        builder.field(name) for name in ("text_no", "start", "end")
    )
    offsets = np.searchsorted(text_indices, np.arange(len(spans) + 1))
    labels = graph.allowed.argmax(axis=0)
    for text_spans, token_slice in zip(spans, map(slice, offsets, offsets[1:])):
        for span in (span for span in text_spans or () if span["kind"] in LABELS):
            label = LABELS.index(span["kind"])
            overlapping = (starts[token_slice] < span["end"]) & (
                ends[token_slice] > span["start"]
            )
            labels[token_slice][overlapping & graph.allowed[label, token_slice]] = label
    return labels


def detect_spans(texts: Iterable[str], weights: crf.Weights) -> Iterator[DetectedSpans]:
    """Yield the detected spans for each text. Inference is batched by token count and never splits a text."""
    builder, pattern_spans = GraphBuilder(), []
    for text in texts:
        pattern_spans.append(find_pattern_spans(text))
        builder.add(text, pattern_spans[-1])
        if builder.n_tokens >= _MAX_BATCH_TOKENS:
            yield from zip(pattern_spans, _predict_spans(builder, weights))
            builder, pattern_spans = GraphBuilder(), []
    yield from zip(pattern_spans, _predict_spans(builder, weights))


def _predict_spans(builder: GraphBuilder, weights: crf.Weights) -> list[list[Span]]:
    """Return each text's spans of candidate tokens predicted as PII, merging adjacent words with the same label."""
    graph = builder.graph()
    labels = crf.predict_labels(graph, weights) * graph.allowed[0]
    src, dst, _ = graph.edges[:, graph.edges[2] == CHAIN]
    continuation_mask = np.zeros(len(labels), bool)
    continuation_mask[dst] = labels[src] == labels[dst]

    spans: list[list[Span]] = [[] for _ in range(builder.n_texts)]
    columns = (
        builder.field("text_no"),
        builder.field("start"),
        builder.field("end"),
        labels,
        continuation_mask,
    )
    for text_idx, start, end, label, is_continuation in zip(
        *(values[labels > 0].tolist() for values in columns)
    ):
        text_spans = spans[text_idx]
        text_spans.append(
            Span(
                LABELS[label], text_spans.pop().start if is_continuation else start, end
            )
        )
    return spans


def find_personal_data(
    docs: DataFrame, weights: crf.Weights, *, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end, by_pattern) with code point offsets, sorted by kind and start.

    Kinds are email, ip, card, phone and name. Pattern matches are always kept, even when two kinds overlap.
    CRF spans never overlap them, and a tie between labels adds no span. Each text is one graph regardless of
    length, and null or empty texts have no spans. No shuffle is needed, and duplicate rows get identical
    results. Other columns pass through, but an existing ``spans`` is replaced. Empty input gives empty output.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        def combine_spans(
            pattern_spans: list[Span], crf_spans: list[Span]
        ) -> list[tuple]:
            tagged_spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in crf_spans
            ]
            return sorted(
                tagged_spans, key=lambda span: (LABELS.index(span[0]), span[1])
            )

        detections = detect_spans((text.as_py() for text in texts), weights)
        return pa.array(
            [combine_spans(*detection) for detection in detections],
            pa.list_(_SPAN_TYPE),
        )

    return with_struct_fields(
        docs, struct(find_spans(text_or_empty(text_col)).alias("spans"))
    )


def redact_personal_data(
    docs: DataFrame, weights: crf.Weights, *, text_col: str = "text"
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``, merging overlaps.

    Texts without spans, including nulls, are unchanged. All rows and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        detections = detect_spans((text.as_py() for text in texts), weights)
        spans = (pattern_spans + crf_spans for pattern_spans, crf_spans in detections)
        return pa.array(
            [
                _redact_spans(text.as_py(), text_spans) if text_spans else None
                for text, text_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_col, coalesce(redact_texts(text_or_empty(text_col)), quoted_col(text_col))
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += (text[position : span.start], f"[{span.kind.upper()}]")
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
