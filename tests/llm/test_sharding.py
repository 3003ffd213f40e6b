import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from aislerank.llm import queries
from aislerank.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.llm import corpora
from tests.support import frame, rows, get_sample_folder


def reference_jump_hash(key: int, buckets: int) -> int:
    bucket, next_bucket = -1, 0
    while next_bucket < buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("buckets", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, buckets):
    rng = random.Random(buckets)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    df = frame(spark, zip(keys), "key bigint")
    actual = dict(rows(df.withColumn("bucket", jump_hash(col("key"), buckets))))
    assert actual == {key: reference_jump_hash(key % 2**64, buckets) for key in keys}


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(spark):
    shard_pairs = rows(
        spark.range(20_000).select(
            shard_for_key("id", 9).alias("a"), shard_for_key("id", 10)
        )
    )
    assert all(after in (before, 9) for before, after in shard_pairs)
    assert all(
        1800 < count < 2200
        for count in Counter(after for _, after in shard_pairs).values()
    )


def test_slots_are_independent_of_partitioning_and_range_size(spark, any_size):
    df = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS site")
    baseline_df = assign_shards(df, 5, key="site")
    repartitioned_df = assign_shards(
        df.repartition(7, "site"), 5, key="site", range_rows=9
    )
    assert rows(baseline_df) == rows(repartitioned_df)
    assert_contiguous_slots(rows(repartitioned_df, "shard", "slot"))


def test_heavily_duplicated_rows_get_contiguous_slots(spark, any_size):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    assignments = rows(assign_shards(df, 4, range_rows=50), "shard", "slot")
    assert len(assignments) == 3000
    assert_contiguous_slots(assignments)


def test_assigns_shard_and_slot_to_all_edge_case_rows(spark, capsys):
    sharded_df = assign_shards(corpora.make_edge_case_df(spark), 3)
    assert sharded_df.count() == len(corpora.make_edge_case_documents())
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert len(set(rows(sharded_df.where("doc_id = 6"), "shard"))) == 1
    corpora.assert_passed_through(sharded_df, {"shard", "slot"})
    corpora.assert_no_python_udfs_or_cross_joins(sharded_df, capsys)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert rows(assign_shards(frame(spark, [], corpora.TEXT_SCHEMA), 3)) == []
    with pytest.raises(ValueError):
        assign_shards(frame(spark, [], corpora.TEXT_SCHEMA), 0)


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50).toDF("doc_id"), 2)
    write_shards(sharded_df, str(tmp_path / "corpus"))
    partition_df = spark.read.parquet(str(tmp_path / "corpus" / "shard=1"))
    assert rows(partition_df) == rows(sharded_df.where("shard = 1").drop("shard"))


def test_sample_manifest_matches_reference(spark):
    manifest = queries.build_shard_manifest(
        spark, get_sample_folder("sf0.01")
    ).toArrow()
    expected = []
    for doc_id, text in corpora.read_sample_rows(
        "sf0.01", "documents", "doc_id", "text"
    ):
        key, text_bytes = (
            xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42),
            text.encode(),
        )
        shards = (reference_jump_hash(key, num_shards) for num_shards in (24, 25))
        expected.append(
            (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes), "key", *shards)
        )
    assert rows(manifest.drop_columns("slot")) == sorted(expected)
    assert_contiguous_slots(rows(manifest, "shard", "slot"))
