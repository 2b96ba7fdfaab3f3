"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from txrisk.errors import MissingInputError
from txrisk.llm.rows import quoted_col, map_rows, share, text_or_empty

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE tokenizers use to split text into words before merging.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No _WORD_PATTERN match spans this boundary, so it is safe to split the text here.
_WORD_END = re.compile(r"(?<=\S)[ \n]")
_SEGMENT_CHARS = 4_096


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer (50,257 tokens) in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encode text as token ids using a ``tokenizers`` file, without adding special tokens.

    Plain byte-level BPE runs in ``tiktoken``, which produces the same ids five times as fast. Segments
    containing a special token string or a very long word fall back to ``tokenizers``.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if ranks := _extract_merge_ranks(config):
            self._merger = tiktoken.Encoding(
                path, pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )

    def encode(self, text: str) -> np.ndarray:
        segments = _split_segments(text) if self._merger else [text]
        return np.concatenate(
            [self._encode_segment(segment) for segment in segments], dtype=ID_TYPE
        )

    def _encode_segment(self, text: str) -> np.ndarray:
        if (
            self._merger
            and 0 < len(text) <= 2 * _SEGMENT_CHARS
            and not any(map(text.__contains__, self._specials))
        ):
            return self._merger.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _split_segments(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WORD_END.search(text, start + _SEGMENT_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["rstrip"] or _WORD_END.search(token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }

    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    in_merge_order = all(
        vocab[first] < vocab[second]
        for first, second in zip(merged_tokens, merged_tokens[1:])
    )
    if not in_merge_order or not char_to_byte.keys() <= vocab.keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return (doc_id, piece, start, length, token_ids) per chunk.

    Only documents with more than ``max_tokens`` ids are split: the first chunk holds the remainder and all
    later chunks are full. ``token_ids`` holds little-endian unsigned 32-bit ids. Null or empty text yields
    only ``end_id``. Each input row produces its own chunks, even if its id is null or duplicated. Other
    columns are ignored, and empty input gives an empty result. Only the driver needs the tokenizer file.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    encoder = share(docs.sparkSession, Encoder(tokenizer_path))
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    end_token = np.array([end_id], ID_TYPE)

    def tokenize_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = np.concatenate([encoder.value.encode(text), end_token])
            for chunk_index, stop in enumerate(
                reversed(range(len(ids), 0, -max_tokens))
            ):
                start = max(0, stop - max_tokens)
                yield doc_id, chunk_index, start, stop - start, ids[
                    start:stop
                ].tobytes()

    id_type = dict(texts.dtypes)["doc_id"]
    return map_rows(
        texts,
        tokenize_rows,
        f"doc_id {id_type}, piece int, start bigint, length bigint, token_ids binary",
    )
