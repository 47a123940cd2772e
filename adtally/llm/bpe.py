"""Byte-level BPE encoding and decoding.

A word's bytes form a doubly linked list of symbols. A priority queue orders mergeable adjacent pairs by
merge rank; entries invalidated by an earlier merge are skipped when popped, so a word of n bytes takes
O(n log n). Decoding concatenates the vocabulary's strings.

Both are narrow transformations: the vocabulary is broadcast and nothing is shuffled. Each distinct word
in a batch is looked up once, and each worker keeps a bounded cache of encoded words.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from adtally.llm.text import null_to_empty

# Pre-tokenization pattern for byte-level BPE; merges never cross match boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Hex ranges of letters and digits added after Unicode 16. The ``tokenizers`` library does not classify them as such.
POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_RANGES
    )
    + "]"
)

# Limits on the broadcast size, the per-worker word cache, and the amount of text processed at once.
MAX_VOCABULARY_SIZE = 2_000_000
REMEMBERED_WORDS = 400_000
SLICE_SIZE = 2 << 20

REMOVED_TOKEN = -1


def pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens, treating characters added after Unicode 16 as punctuation."""
    if text.isascii() or not _POST_UNICODE_16_PATTERN.search(text):
        return PRETOKENIZE_PATTERN.findall(text)
    return [
        text[match.start() : match.end()]
        for match in PRETOKENIZE_PATTERN.finditer(
            _POST_UNICODE_16_PATTERN.sub("#", text)
        )
    ]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


@dataclass
class Vocabulary:
    """A byte-level BPE model. ``merges`` holds the left, right and merged token ids, indexed by rank."""

    strings: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    ranks: dict[tuple[int, int], int]
    added: dict[str, int]
    remembered: dict[bytes, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_token = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        _require_plain_byte_level(spec)
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        strings = [b""] * (max([*ids.values(), *added_tokens.values()]) + 1)
        for token, token_id in (ids | added_tokens).items():
            strings[token_id] = (
                bytes(map(alphabet.get, token))
                if set(token) <= alphabet.keys()
                else token.encode()
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        return cls(
            strings,
            [ids[character] for character in sorted(alphabet, key=alphabet.get)],
            merges,
            ranks,
            added_tokens,
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Return a pre-token's ids, merging the lowest-ranked pair first and the leftmost on ties."""
        get_rank, merges = self.ranks.get, self.merges
        symbols = [*map(self.byte_ids.__getitem__, pretoken), REMOVED_TOKEN]
        next_links = list(range(1, len(symbols) + 1))
        prev_links = list(range(-1, len(symbols)))
        queue = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, REMOVED_TOKEN
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(queue, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != REMOVED_TOKEN]

    def _piece_ids(self, pretoken: bytes) -> bytes:
        if not (ids := self.remembered.get(pretoken)):
            ids = array("i", self.merge(pretoken)).tobytes()
            if len(pretoken) <= 32:
                self.remembered[pretoken] = ids
        return ids

    def _word_ids(self, word: bytes) -> bytes:
        """Return the packed token ids of a word, including its punctuation and any added tokens."""
        packed_ids = []
        for i, part in enumerate(
            self._added_token.split(word.decode(errors="replace"))
        ):
            if i % 2:
                packed_ids.append(array("i", [self.added[part]]).tobytes())
            else:
                packed_ids += [
                    self._piece_ids(pretoken.encode()) for pretoken in pretokenize(part)
                ]
        return b"".join(packed_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids. The input must not contain nulls."""
        # Frequent words tend to be cached early, so evict the newest entries first.
        while len(self.remembered) > REMEMBERED_WORDS:
            self.remembered.popitem()
        words, first_word_indices = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        get_cached = self.remembered.get
        packed_ids = [
            get_cached(word) or self._word_ids(word)
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        data, offsets = _get_bytes_and_offsets(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets[first_word_indices] // 4, pa.int32()), data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(REMOVED_TOKEN).to_numpy()
        lookup_indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.strings)),
            flat_ids,
            len(self.strings),
        )
        data, offsets = _get_bytes_and_offsets(
            pa.array([*self.strings, b""], pa.large_binary()).take(lookup_indices)
        )
        ends = offsets[np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise([0, *ends])
            ],
            pa.string(),
        )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    tokens_supported = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or regex.search(r"\s", token["content"])
        for token in spec["added_tokens"]
    )
    split_supported = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    model_supported = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if (
        not (tokens_supported and split_supported and model_supported)
        or pre_tokenizer["add_prefix_space"]
        or spec.get("normalizer")
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, prefixes or suffixes is supported"
        )
    if len(model["vocab"]) > MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY_SIZE} tokens")


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and its value offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable words, and also return the index of each text's first word.

    A pre-token never extends from a visible character into whitespace, so it is safe to split there.
    """
    data, offsets = _get_bytes_and_offsets(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    # A space before a visible character also always starts a pre-token.
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return words, np.searchsorted(starts, offsets)


def _convert_in_batches(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str,
    value: Column,
    size: Column,
    output_types: Mapping[str, DataType],
    convert: Callable[[Vocabulary, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Replace ``input_col`` with the columns ``convert`` computes from ``value``, in slices of about ``SLICE_SIZE``."""
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    vocabulary_fields = (
        vocabulary.strings,
        vocabulary.byte_ids,
        vocabulary.merges,
        vocabulary.ranks,
        vocabulary.added,
        {},
    )
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary_fields)
    passthrough_fields = [
        column for column in df.schema if column.name not in (input_col, *output_types)
    ]
    schema = StructType(
        [
            *passthrough_fields,
            *(StructField(name, data_type) for name, data_type in output_types.items()),
        ]
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Vocabulary(*vocabulary_broadcast.value)
        for batch in batches:
            _, slice_starts = np.unique(
                np.cumsum(batch["size"].fill_null(0).to_numpy()) // SLICE_SIZE,
                return_index=True,
            )
            for start, end in pairwise([*slice_starts, len(batch)]):
                *passthrough_arrays, values, _ = batch[start:end].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *convert(model, values)], names=schema.names
                )

    passthrough_cols = (
        F.col(f"`{column.name.replace('`', '``')}`").alias(f"_{i}")
        for i, column in enumerate(passthrough_fields)
    )
    return df.select(
        *passthrough_cols, value.alias("value"), size.alias("size")
    ).mapInArrow(convert_batches, schema)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Replace each row's text with its token ids. If ``decoded_col`` is set, also decode them in the same pass.

    No special tokens are inserted and there is no truncation or padding. An added token that appears in
    the text is encoded as that token. Null or empty text yields no ids. Rows are processed independently,
    so rows with null ids and duplicate rows pass through, as do other columns unless an output column
    replaces them. Empty input returns no rows.
    """

    def encode_batch(model: Vocabulary, texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, model.decode(ids)] if decoded_col else [ids]

    text = null_to_empty(text_col).cast("binary")
    output_types = {ids_col: ArrayType(IntegerType())} | (
        {decoded_col: StringType()} if decoded_col else {}
    )
    return _convert_in_batches(
        docs,
        vocabulary,
        text_col,
        text,
        F.octet_length(text_col),
        output_types,
        encode_batch,
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace each row's token ids with the decoded text, including added tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. Rows and other columns pass through as in ``encode``.
    """

    def decode_batch(model: Vocabulary, ids: pa.Array) -> list[pa.Array]:
        return [model.decode(ids)]

    ids = F.col(ids_col)
    return _convert_in_batches(
        encoded,
        vocabulary,
        ids_col,
        ids,
        F.array_size(ids),
        {text_col: StringType()},
        decode_batch,
    )


def ids_digest(ids: Column | str) -> Column:
    """Return the SHA-256 hex digest of the comma-separated decimal token ids."""
    return F.sha2(F.btrim(F.to_json(ids), F.lit("[]")), 256)
