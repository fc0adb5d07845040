"""Byte-level BPE encoding and decoding of documents, matching the tokenizers library's output."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aislewise.llm.batches import (
    unpack_binary_array,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    pieces,
    slice_by_size,
    iter_text_slices,
)
from aislewise.llm.bpe_merges import MergeTable
from aislewise.llm.bpe_words import CONTEXT_CHARACTERS, PreTokenizer
from aislewise.llm.documents import select_id_and_text

# Larger than the default slice size, because each distinct word is looked up once per slice.
ENCODING_SLICE = 1 << 21

_MEMO_BYTES = 16 << 20
# Vocabulary files map these bytes to themselves, and the rest to code points from U+0100 upward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100))


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file.

    The file is read on the driver, and its lookup tables are serialized with the tasks. Special
    tokens in the text map to their ids; none are inserted, and there is no truncation or padding.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        special_tokens = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        tokens = [b""] * (max([*vocabulary.values(), *special_tokens.values()]) + 1)
        for token_text, token_id in vocabulary.items():
            if token_text not in special_tokens:
                tokens[token_id] = token_text.translate(_UNPRINTABLE).encode("latin-1")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.merges = MergeTable(tokens, np.array(merges, np.int64).reshape(-1, 3))
        for content, token_id in special_tokens.items():
            tokens[token_id] = content.encode()

        self.token_lengths = np.array([len(token) for token in tokens])
        # Text more than this many bytes away cannot affect a word boundary.
        self.context_bytes = 4 * (
            CONTEXT_CHARACTERS + max(map(len, special_tokens), default=0)
        )
        self._spellings = pa.array([*tokens, b""], pa.large_binary())
        self._split = PreTokenizer(list(special_tokens))
        self._n_special = len(special_tokens)
        self._known_words = pa.array(
            [content.encode() for content in special_tokens], pa.large_binary()
        )
        self._known_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text in a slice."""
        ids, counts = zip(
            *map(self._encode_part, pieces(texts, ENCODING_SLICE)), strict=True
        )
        return to_list_array(np.concatenate(ids), lengths_to_offsets(sum(counts)))

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text in a slice."""
        return sum(
            self._encode_part(chunk)[1] for chunk in pieces(texts, ENCODING_SLICE)
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        unknown_id = len(self.token_lengths)
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = unpack_binary_array(self._spellings.take(ids))
        text_offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            str(text_bytes, "utf-8", "replace")
            for text_bytes in np.split(data, text_offsets[1:-1])
        ]

    def _encode_part(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the count per text. Only uncached words are encoded."""
        words, word_offsets = self._split(texts)
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_ids = self.merges.encode(dict_encoded.dictionary[n_cached:])
        all_ids = pa.concat_arrays([self._known_ids, new_ids])

        # Frequent words tend to appear early, so evict the newest cache entries first.
        cache_size = len(all_ids)
        while (
            all_ids[:cache_size].nbytes + dict_encoded.dictionary[:cache_size].nbytes
            > _MEMO_BYTES
        ):
            cache_size //= 2
        cache_indices = np.arange(max(cache_size, self._n_special))
        self._known_words, self._known_ids = dict_encoded.dictionary.take(
            cache_indices
        ), all_ids.take(cache_indices)

        ids, offsets = unpack_list_array(all_ids.take(dict_encoded.indices[n_cached:]))
        return ids, np.diff(offsets[word_offsets])


def encode_documents(
    docs_df: DataFrame, tokenizer: ByteBpe, decode: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``token_ids`` without a shuffle.

    If ``decode`` is set, the ids are also decoded into a ``decoded`` column in the same task. Each
    input row produces an output row, including duplicates and rows with a null id. Null or empty
    text produces no tokens and decodes to an empty string.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], ENCODING_SLICE):
                ids = tokenizer.encode(texts)
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "token_ids": ids,
                }
                if decode:
                    columns["decoded"] = pa.array(
                        tokenizer.decode(ids), batch["text"].type
                    )
                yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_tokens long, token_ids array<int>" + ", decoded string" * decode
    )
    return select_id_and_text(docs_df).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    Special tokens are included in the text. Null lists are treated as empty, null and unknown ids
    are skipped, and invalid UTF-8 bytes become replacement characters.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            ):
                texts = pa.array(
                    tokenizer.decode(batch["token_ids"][rows]), pa.string()
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    typed_df = encoded_df.select(
        col("doc_id").cast("long"), col("token_ids").try_cast("array<int>")
    )
    return typed_df.mapInArrow(decode_batches, "doc_id long, text string")


def _validate_tokenizer_config(config: dict) -> None:
    """Reject settings for which the output would differ from the tokenizers library."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
    special_tokens = [token["content"] for token in added_tokens]
    overlap_checks = (
        b.startswith(a[i:])
        for a, b in product(special_tokens, special_tokens)
        for i in range(1, len(a))
    )
    if any(overlap_checks) or any(
        content.split() != [content] for content in special_tokens
    ):
        raise ValueError(
            "special tokens must not overlap each other or hold white space"
        )
