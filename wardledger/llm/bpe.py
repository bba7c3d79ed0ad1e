"""Byte-level byte-pair encoding (Sennrich et al., 2016; Radford et al., 2019) with merges vectorized in NumPy.

Token ids are stored as binary, four little-endian bytes each, which is the layout training data loaders memory-map.
"""

import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from wardledger.llm.pretokenizer import character_classes, find_word_starts

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "token_ids binary, n_tokens long"
_DECODED_SCHEMA = "decoded string"
_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Tokenizer:
    """An array-backed BPE tokenizer.

    `pair_keys` is sorted, `pair_ranks` is aligned with it, and `merged` is indexed by rank. A lower-ranked pair
    can only affect whether another pair merges if it is at most `reach` symbols away.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    reach: int
    special: dict[bytes, int]
    classes: np.ndarray

    def encode(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the token ids and token count of each text. Each distinct word is encoded only once per batch."""
        data, offsets = flatten_bytes(_decode_utf8(texts).cast(pa.binary()))
        special_start, special_end, special_id = self._find_special(data, offsets)
        starts = find_word_starts(
            data, np.concatenate([offsets, special_start, special_end]), self.classes
        )
        starts = np.setdiff1d(
            starts,
            concat_ranges(special_start + 1, special_end - special_start - 1),
            assume_unique=True,
        )
        words = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
        ids, sizes = self._merge_words(*flatten_bytes(words.dictionary))

        dict_idx = words.indices.to_numpy().copy()
        dict_idx[np.searchsorted(starts, special_start)] = len(sizes) + np.arange(
            len(special_id)
        )
        ids = np.append(ids, special_id).astype(TOKEN_ID_DTYPE)
        sizes = np.append(sizes, np.ones_like(special_id))
        token_ids = ids[
            concat_ranges(sizes_to_offsets(sizes)[dict_idx], sizes[dict_idx])
        ]
        token_offsets = sizes_to_offsets(sizes[dict_idx])[
            np.searchsorted(starts, offsets)
        ]
        return to_binary_array(
            token_ids, token_offsets * TOKEN_ID_DTYPE.itemsize
        ), np.diff(token_offsets)

    def decode(self, token_ids: pa.BinaryArray) -> pa.StringArray:
        data, offsets = flatten_bytes(token_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("token ids must have four bytes each")
        # Clamp out-of-range ids to the last token, an empty placeholder for unknown ids.
        text, bounds = flatten_bytes(
            self.tokens.take(
                np.minimum(data.view(TOKEN_ID_DTYPE), len(self.tokens) - 1)
            )
        )
        return _decode_utf8(
            to_binary_array(text, bounds[offsets // TOKEN_ID_DTYPE.itemsize])
        )

    def _find_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of the added tokens in the texts, using leftmost-longest matching."""
        matches = []
        if self.special:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            )
            text = data.tobytes()
            for start, end in zip(offsets, offsets[1:]):
                matches += [
                    (*match.span(), self.special[match[0]])
                    for match in pattern.finditer(text, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _merge_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges, and return the concatenated token ids of all words and each word's token count.

        Each iteration merges all occurrences of every word's lowest-ranked pair. Ranks are recomputed only for
        pairs adjacent to a merge, and fully merged words are removed from the working arrays. A very long word
        would take thousands of iterations, so its independent segments are merged in the same iteration.
        """
        symbols = self.byte_ids[data]
        word_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = find_run_starts(word_ids)
            sizes = np.diff(starts, append=len(symbols))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            if sizes.max() > 3 * self.reach:
                min_ranks = np.maximum(
                    min_ranks, _min_neighbouring_rank(ranks, self.reach)
                )
            pair_idx = _drop_overlapping_pairs(
                ((ranks == min_ranks) & (ranks != _NO_MERGE)).nonzero()[0], ranks
            )
            symbols[pair_idx], ranks[pair_idx], is_active[pair_idx + 1] = (
                self.merged[ranks[pair_idx]],
                -1,
                False,
            )
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            merged_idx = (ranks < 0).nonzero()[0]
            stale_idx = np.append(merged_idx, np.maximum(merged_idx - 1, 0))
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        return symbols[np.argsort(word_ids, kind="stable")], np.bincount(
            word_ids, minlength=len(offsets) - 1
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position in `left_idx`, using binary search."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        key_idx = np.searchsorted(self.pair_keys, keys)
        is_pair = (
            (self.pair_keys[key_idx] == keys)
            & (word_ids[left_idx] == word_ids[right_idx])
            & (right_idx > left_idx)
        )
        return np.where(is_pair, self.pair_ranks[key_idx], _NO_MERGE)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a plain byte-level BPE tokenizer from a `tokenizers` JSON file. Only the driver needs access to the file.

    Truncation, padding and post-processing are not applied. Other tokenizer types raise a ValueError.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [model.get(name) for name in _UNSUPPORTED_OPTIONS]
    unsupported += [
        spec.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab, alphabet = model["vocab"], _byte_alphabet()
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    special = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
    id_to_bytes = {idx: content for content, idx in special.items()}
    id_to_bytes |= {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in vocab.items()
        if idx not in id_to_bytes
    }
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    # Append a sentinel key that matches no pair, so binary search always returns an in-bounds index.
    keys = np.array(
        [*(vocab[left] << 32 | vocab[right] for left, right in pairs), 2**63 - 1]
    )
    return Tokenizer(
        tokens=pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 2)],
            pa.binary(),
        ),
        byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        merged=np.array([vocab[left + right] for left, right in pairs], np.int32),
        reach=_max_token_bytes(pairs),
        special=special,
        classes=character_classes(),
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`. Null text is treated as empty.

    Each row is encoded independently and without truncation, regardless of ids, duplicate rows or text length.
    Special tokens are not inserted, but any that appear literally in the text are mapped to their ids. Other
    columns are preserved unless they share a name with an output column. Empty input produces empty output.
    """
    return map_texts(docs, _ENCODED_SCHEMA, tokenizer.encode)


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Rows,
    other columns and empty input are handled as in `encode_documents`.
    """
    return map_texts(
        docs,
        _DECODED_SCHEMA,
        lambda token_ids: [tokenizer.decode(token_ids)],
        "token_ids",
    )


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in a single pass, for checking that encoding is lossless."""

    def round_trip(texts: pa.BinaryArray) -> tuple:
        token_ids, counts = tokenizer.encode(texts)
        return token_ids, counts, tokenizer.decode(token_ids)

    return map_texts(docs, f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}", round_trip)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _max_token_bytes(pairs: list[list[str]]) -> int:
    """Return the byte length of the longest token.

    Fall back to `sys.maxsize` unless every merge ranks after all merges that produce its parts.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    is_ordered = all(
        rank_by_token.get(part, -1) < rank
        for rank, pair in enumerate(pairs)
        for part in pair
    )
    return max(map(len, rank_by_token), default=1) if is_ordered else sys.maxsize


def _min_neighbouring_rank(ranks: np.ndarray, block_size: int) -> np.ndarray:
    """For each position, return the minimum rank across its own block and the two adjacent blocks."""
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), block_size)), 1, "edge"
    )
    return np.repeat(
        np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]),
        block_size,
    )[: len(ranks)]


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """In each run of overlapping pairs, as in "aaaa", keep every other pair starting from the left.

    The entire run is deferred if its actual first pair is not in `positions`.
    """
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    first_in_run = np.repeat(
        positions[run_starts], np.diff(run_starts, append=len(positions))
    )
    return positions[
        ((positions - first_in_run) % 2 == 0)
        & (ranks[first_in_run - 1] != ranks[first_in_run])
    ]


def _decode_utf8(values: pa.BinaryArray) -> pa.StringArray:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.string(),
        )
