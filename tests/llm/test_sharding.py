import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from rooftally.llm import queries
from rooftally.llm.sharding import (
    SlotMapStore,
    assign_shards,
    compute_record_stats,
    assign_record_positions,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [(n, prose(rng, rng.randrange(1, 50))) for n in range(3000)]


def assert_balanced_and_gapless(assignments, num_shards):
    """Assert that (shard, position, size) tuples form balanced shards with contiguous positions."""
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for shard, position, size in assignments:
        shard_sizes[shard] += size
        positions_by_shard[shard].append(position)
    assert set(shard_sizes) == set(range(num_shards))
    assert max(shard_sizes.values()) <= 1.02 * shard_sizes.total() / num_shards
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_duplicate_texts_are_colocated(spark, data_dir):
    placement_df = queries.shard_placement(spark, data_dir)
    assert not uses_python_udf(placement_df)
    actual = placement_df.collect()
    assert_balanced_and_gapless(((row.shard, row.slot, row.size) for row in actual), 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    expected = (
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert_rows_equal((row[:4] for row in actual), expected)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )


def test_hot_key_is_split_across_shards(spark, rows, output, any_size):
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    hot_key_rows = [(5000 + n, "one and the same text " * 5) for n in range(500)]
    records_df = compute_record_stats(
        documents(spark, rows[:1000] + edge_case_rows + hot_key_rows)
    )
    slot_map = SlotMapStore(spark, output).rebalance(records_df, shards=8)
    assignments = (
        assign_record_positions(records_df, slot_map)
        .select("shard", "position", "size")
        .collect()
    )
    assert len(slot_map.split_groups) == 1 and len(assignments) == 1500 + len(
        edge_case_rows
    )
    assert_balanced_and_gapless(assignments, 8)


def test_splits_only_the_oversized_group(spark, rows, output):
    doc_ids = itertools.count(5000)
    duplicates = [(next(doc_ids), "one and the same text " * 5) for _ in range(1500)]
    duplicates += [
        (next(doc_ids), f"small group {n:02} " * 7)
        for n in range(50)
        for _ in range(12)
    ]
    records_df = compute_record_stats(
        documents(spark, rows + duplicates), F.col("text")
    )
    slot_map = SlotMapStore(spark, output).rebalance(records_df, shards=8)
    assert 12 * 106 > 0.015 * slot_map.fair_share()

    assignments = assign_record_positions(records_df, slot_map).collect()
    assert_balanced_and_gapless(
        ((row.shard, row.position, row.size) for row in assignments), 8
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assignments}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        duplicates[0][1]
    ]
    assert all(row.is_split == (row.text == duplicates[0][1]) for row in assignments)


def test_splits_minimum_number_of_groups_when_each_fits_a_shard(spark, rows, output):
    # Each of the five groups fills about 60% of a shard, so only four fit unsplit in four shards.
    duplicates = [(5000 + n, f"group {n % 5} " * 12) for n in range(3000)]
    records_df = compute_record_stats(documents(spark, rows[:900] + duplicates))
    slot_map = SlotMapStore(spark, output).rebalance(records_df, shards=4)
    assert 0.5 < 600 * 97 / slot_map.fair_share() < 0.7
    assert len(slot_map.split_groups) == 1 and not slot_map.overfull_shards()


def test_shard_assignments_match_reference(spark, rows, output, any_size):
    rows = [
        *rows[:300],
        *((400 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        rows[0],
    ]
    records_by_slot = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        records_by_slot[xxhash.xxh64_intdigest(data, seed=42) % 4096].append(
            (doc_id, len(data) + 1)
        )
    slot_sizes = {
        slot: sum(size for _, size in records)
        for slot, records in records_by_slot.items()
    }
    shard_sizes, slot_to_shard = [0] * 4, {}
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        slot_to_shard[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[slot_to_shard[slot]] += slot_sizes[slot]
    position_counters = defaultdict(itertools.count)
    expected = [
        (
            doc_id,
            size,
            slot,
            slot_to_shard[slot],
            next(position_counters[slot_to_shard[slot]]),
        )
        for slot in sorted(records_by_slot)
        for doc_id, size in records_by_slot[slot]
    ]

    conflicting_names = ["rank_no", "group", "copy", "slice", "offset"]
    extra_columns = (
        F.lit(f"my {name}").alias(name)
        for name in [*conflicting_names, "position", "shard"]
    )
    records_df = compute_record_stats(documents(spark, rows), *extra_columns)
    assigned_df = assign_record_positions(
        records_df, SlotMapStore(spark, output).rebalance(records_df, shards=4)
    )
    actual_df = assigned_df.select(
        "doc_id", "size", "virtual_slot", "shard", "position", *conflicting_names
    )
    assert_rows_equal(
        actual_df,
        ((*row, *(f"my {name}" for name in conflicting_names)) for row in expected),
    )


def test_rebalance_limits_data_movement_and_retains_all_versions(spark, rows, output):
    records_df = compute_record_stats(documents(spark, rows))
    store = SlotMapStore(spark, output)
    initial, unchanged, scaled_up, scaled_down = (
        store.rebalance(records_df, shards) for shards in (8, 8, 9, 6)
    )

    def get_moved_fraction(old_map, new_map):
        slots = zip(old_map.owners, new_map.owners, new_map.slot_bytes)
        return sum(
            size for old_shard, new_shard, size in slots if old_shard != new_shard
        ) / sum(new_map.slot_bytes)

    assert get_moved_fraction(initial, unchanged) == 0
    assert (
        get_moved_fraction(unchanged, scaled_up) < 1.1 / 9
        and get_moved_fraction(scaled_up, scaled_down) < 1.1 * 3 / 9
    )
    for slot_map in (scaled_up, scaled_down):
        assert max(slot_map.shard_bytes()) < 1.02 * min(slot_map.shard_bytes())
    assert (store.load(1), store.load(), store.load(5)) == (initial, scaled_down, None)
    with pytest.raises(ValueError):
        store.rebalance(records_df, 5000)


def test_writes_documents_to_assigned_shards(spark, rows, output):
    oversized_row = (None, "x" * 3_000_000)
    docs_df = with_conflicting_columns(
        documents(spark, [*rows[:200], oversized_row, (1, None)])
    )
    slot_map = SlotMapStore(spark, f"{output}/map").rebalance(
        compute_record_stats(docs_df), shards=4
    )
    assert preserves_conflicting_columns(
        assign_shards(docs_df, slot_map), changed=["shard"]
    )
    write_shards(docs_df, slot_map, f"{output}/shards")
    expected_df = assign_record_positions(
        compute_record_stats(docs_df), slot_map
    ).select("doc_id", "shard")
    assert_rows_equal(
        spark.read.parquet(f"{output}/shards").select("doc_id", "shard"), expected_df
    )
