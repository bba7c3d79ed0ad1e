"""Tests that each corpus pipeline stage passes its output to the next."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_simhash import reference_fingerprint
from wardledger.llm.frames import read_table, stored
from wardledger.sources.literals import create_literal_df

STAGES = dict(corpus_pipeline.STAGES)


def make_corpus(spark, rows):
    """Build documents with null metadata and extra columns whose names collide with those the operators use."""
    padded_rows = [(*row, None, None, None) for row in rows]
    return documents(
        spark,
        padded_rows,
        "score",
        "epoch",
        "n_tokens",
        more="lang string, source string, n_chars long",
    )


def test_each_stage_transforms_previous_output(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    # Add copies without line breaks, which only the near-duplicate stage can detect.
    single_line_df = docs.selectExpr(
        "doc_id + 5000", "replace(text, '\\n', ' ')", "lang", "source", "n_chars"
    )
    docs = docs.union(single_line_df.where("doc_id < 50"))
    snapshots = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, sf_dir, "documents").dtypes
        docs = stored(stage(spark, docs, sf_dir))
        snapshots.append(docs.collect())
    raw, filtered, line_deduped, near_deduped, mixed, tokenized = snapshots

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    lines = [
        line for row in line_deduped for line in row.text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines)) and all(
        row.n_chars == len(row.text) > 0 for row in line_deduped
    )
    assert {row.doc_id for row in line_deduped} < {row.doc_id for row in filtered}
    assert set(near_deduped) < set(line_deduped)
    assert len({reference_fingerprint(row.text) for row in near_deduped}) == len(
        near_deduped
    )
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))
    digests = sorted(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert sorted((row.doc_id, row.decoded_sha256) for row in tokenized) == digests


def test_multiline_near_duplicate_is_removed_entirely(spark, sf_dir):
    lines = [generate_text(40, seed) for seed in range(12)]
    edited_lines = [
        f"{line} with three more" if i % 5 == 0 else line
        for i, line in enumerate(lines)
    ]
    texts = [
        "\n".join(lines),
        "\n".join(edited_lines),
        f"{generate_text(60, 20)}\n{lines[1]}",
        generate_text(12, 21),
    ]
    line_deduped_df = stored(
        STAGES["line_dedup"](spark, make_corpus(spark, enumerate(texts)), sf_dir)
    )
    near_deduped_df = STAGES["simhash_near_dedup"](spark, line_deduped_df, sf_dir)
    assert sorted(near_deduped_df.select("doc_id", "text").collect()) == [
        (0, texts[0]),
        (2, generate_text(60, 20)),
        (3, texts[3]),
    ]


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name):
    rows = make_edge_case_rows() + [
        (i, generate_text(60 if i % 2 else 1 + i % 9, i)) for i in range(40)
    ]
    labels_df = create_literal_df(
        spark, [(i, i % 2) for i in range(40)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    word_counts = [len((text or "").split()) for _, text in rows]
    expected = {
        "quality_classifier": [
            row for row, n_words in zip(rows, word_counts) if n_words >= 40
        ],
        "line_dedup": rows,
        "simhash_near_dedup": [
            (1001, None),
            *{row for row, n_words in zip(rows, word_counts) if n_words},
        ],
        "source_mixing": [row for row, n_words in zip(rows, word_counts) if n_words],
        "bpe_encoding": [
            (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows
        ],
    }
    result_df = STAGES[name](spark, make_corpus(spark, rows), str(tmp_path))
    actual_df = result_df.select(
        "doc_id",
        (
            "text"
            if result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            else "decoded_sha256"
        ),
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected[name])


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_end_to_end_run_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_literal_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    non_blank_texts = {text for _, text in rows if (text or "").strip()}
    assert sorted(row.decoded_sha256 for row in actual) == sorted(
        sha256(text.encode()).hexdigest() for text in non_blank_texts
    )
