"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

import json
import os
import random
import string
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_checked_results,
)
from wardledger.llm.bpe import (
    TOKEN_ID_DTYPE,
    decode_documents,
    encode_documents,
    load_tokenizer,
    round_trip_documents,
)
from wardledger.llm.frames import read_table
from wardledger.llm.pretokenizer import find_word_starts
from wardledger.llm.queries import TOKENIZER_FILE, token_digests

TEXT_FRAGMENTS = [
    *"'stmdS aé1²!\n\t\x1c\x85 　😀",
    "  ",
    "re",
    "ve",
    "ll",
    "'",
    "<|endoftext|>",
    "<|",
    "aaa",
    "the",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
)


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def ours(folder):
    return load_tokenizer(folder / TOKENIZER_FILE)


@pytest.fixture(scope="module")
def theirs(folder):
    return tokenizers.Tokenizer.from_file(str(folder / TOKENIZER_FILE))


def packed(ids) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_reference_and_round_trips(ours, theirs, texts):
    token_ids, counts = ours.encode(pa.array(texts, pa.binary()))
    expected = [theirs.encode(text, add_special_tokens=False).ids for text in texts]
    assert token_ids.to_pylist() == list(
        map(packed, expected)
    ) and counts.tolist() == list(map(len, expected))
    assert ours.decode(token_ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(50_250, 50_260))))
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(ours, theirs, ids):
    assert ours.decode(pa.array([packed(ids)])).to_pylist() == [
        theirs.decode(ids, skip_special_tokens=False)
    ]


def test_pretokenizer_matches_reference_on_all_unicode_characters(ours, theirs):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    data = np.frombuffer(text.encode(), np.uint8)
    word_lengths = np.diff(
        find_word_starts(data, np.array([0]), ours.classes), append=len(data)
    )
    assert word_lengths.tolist() == [
        len(word) for word, _ in theirs.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_handles_edge_case_rows_and_very_long_words(spark, ours, theirs):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 100_001),
        (2, generate_text(5000, 2).replace(" ", "")),
        (3, " " * 50_000),
    ]
    encoded_df = encode_documents(documents(spark, rows, "n_tokens", "Decoded"), ours)
    actual = collect_checked_results(
        decode_documents(encoded_df, ours), "text", "token_ids", "n_tokens", "decoded"
    )
    assert len(actual) == len(rows)
    for text, token_ids, count, decoded in actual:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert (token_ids, count, decoded) == (packed(ids), len(ids), text or "")


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters, "aeo", "0123", "-=*._", "ÃÂ"]
)
@pytest.mark.parametrize("longest_run", [1, 5, 700])
def test_chunked_merging_of_long_words_matches_reference(
    ours, theirs, alphabet, longest_run
):
    rng = random.Random(longest_run)
    runs = [
        rng.choice(alphabet) * rng.randint(1, longest_run)
        for _ in range(60_000 // longest_run)
    ]
    texts = ["".join(runs), "short words between", "".join(runs[::7])]
    expected = [
        packed(theirs.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert ours.encode(pa.array(texts, pa.binary()))[0].to_pylist() == expected


def test_out_of_order_merges_require_unbounded_context(ours, folder, tmp_path):
    spec = json.loads((folder / TOKENIZER_FILE).read_text(encoding="utf-8"))
    spec["model"]["merges"] = [["th", "e"], ["t", "h"]]
    (tmp_path / TOKENIZER_FILE).write_text(json.dumps(spec))
    assert (ours.reach, load_tokenizer(tmp_path / TOKENIZER_FILE).reach) == (
        128,
        sys.maxsize,
    )


def test_empty_input_returns_no_rows(spark, ours):
    assert round_trip_documents(documents(spark, []), ours).collect() == []


def test_rejects_unsupported_tokenizer_types(folder):
    with pytest.raises(ValueError):
        load_tokenizer(folder / "word_bpe_49k.json")


def test_token_digests_match_reference_on_sample_documents(spark, sf_dir, theirs):
    expected = []
    for row in read_table(spark, sf_dir, "documents").collect():
        ids = theirs.encode(row.text, add_special_tokens=False).ids
        expected.append(
            (
                row.doc_id,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(row.text.encode()).hexdigest(),
            )
        )
    assert sorted(map(tuple, token_digests(spark, sf_dir).collect())) == sorted(
        expected
    )
