"""Tests for sharding by extendible hashing against a recursive bucket-splitting reference."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, xxhash64
from xxhash import xxh64_intdigest

from tests.compare import get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, collect_checked_results
from wardledger.llm.frames import read_table
from wardledger.llm.queries import document_shards
from wardledger.llm.sharding import assign_shards, write_shards


def reference_shard_splits(
    items: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    if sum(size for _, size in items) <= max_bytes:
        return {bits: f"s{prefix}" for bits, _ in items}
    buckets = {
        bit: [item for item in items if item[0][len(prefix)] == bit] for bit in "01"
    }
    return reference_shard_splits(
        buckets["0"], max_bytes, f"{prefix}0"
    ) | reference_shard_splits(buckets["1"], max_bytes, f"{prefix}1")


def test_splits_only_oversized_buckets_at_any_depth(spark):
    rows = [(i, "é" * (i * 7 % 50)) for i in range(600)]
    sharded_df = assign_shards(documents(spark, rows, "shard"), 100)
    actual = collect_checked_results(
        sharded_df.withColumn("bits", lpad(F.bin(xxhash64("doc_id")), 64, "0")),
        "bits",
        "text",
        "shard",
    )
    expected = reference_shard_splits(
        [(bits, len(text.encode())) for bits, text, _ in actual], 100
    )
    assert (
        len(actual) == len(rows)
        and {bits: shard for bits, _, shard in actual} == expected
    )
    assert max(map(len, expected.values())) > 14
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))


def test_written_shards_respect_size_limit_and_preserve_rows_with_duplicate_ids(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *[(7, "same " * 20)] * 60,
        *((None, "n" * size) for size in range(80, 120)),
    ]
    written_rows = collect_checked_results(
        write_shards(documents(spark, rows), str(tmp_path / "shards"), 1000),
        "doc_id",
        "text",
        "shard",
    )
    assert Counter(row[:2] for row in written_rows) == Counter(rows)
    sizes_by_shard = defaultdict(list)
    for _, text, shard in written_rows:
        sizes_by_shard[shard].append(len((text or "").encode()))
    assert all(
        sum(doc_sizes) <= 1000 or len(doc_sizes) == 1
        for doc_sizes in sizes_by_shard.values()
    )
    assert sorted(file.parent.name for file in tmp_path.rglob("*.parquet")) == sorted(
        f"shard={name}" for name in sizes_by_shard
    )


def test_empty_input_produces_no_shards(spark):
    assert write_shards(documents(spark, [])).collect() == []


def test_report_matches_reference_and_writes_one_shard_per_task(
    spark, sf_dir, tmp_path
):
    texts = dict(
        read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    hash_bits = {
        doc_id: f"{xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"
        for doc_id in texts
    }
    shards = reference_shard_splits(
        [(hash_bits[doc_id], len(text.encode())) for doc_id, text in texts.items()],
        150_000,
    )
    report_df = document_shards(
        spark, sf_dir, str(tmp_path / "shards"), max_bytes=150_000
    )
    assert sorted(report_df.collect()) == sorted(
        (doc_id, shards[hash_bits[doc_id]], len(texts[doc_id].encode()))
        for doc_id in texts
    )

    task_ids = [file.name.split("-")[1] for file in tmp_path.rglob("*.parquet")]
    assert (
        len(set(task_ids))
        == len(set(shards.values()))
        > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
