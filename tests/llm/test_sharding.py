from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import xxhash64

from starloom.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows


def test_slot_counts_match_shard_weights_within_one_slot():
    assert {*Counter(ShardTable.fill(64).owners).values()} == {1024, 1025}
    assert Counter(ShardTable.fill({3: 1, 7: 4}, size=101).owners) == {3: 20, 7: 81}


def test_removing_shard_reassigns_few_other_slots():
    before = ShardTable.fill(50)
    after = ShardTable.fill({shard: 1 for shard in range(50) if shard != 17})
    assert 1 / 50 <= before.moved_share(after) < 1.5 / 50


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (0, 7), (8, 7), ({1: 0}, 7), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_table_arguments(shards, size):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, size)


def test_assign_shards_uses_native_broadcast_join_and_balances_skewed_input(spark):
    shard_table = ShardTable.fill(8, size=1009)
    sharded_df = assign_shards(
        spark.range(16_000).selectExpr("id as doc_id", "'same' as text"), shard_table
    )
    plan = get_query_plan(sharded_df)
    rows = collect_sorted_rows(sharded_df.select(xxhash64("doc_id"), "slot", "shard"))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    assert all(
        slot == id_hash % 1009 and shard == shard_table.owners[slot]
        for id_hash, slot, shard in rows
    )
    assert all(
        1800 < size < 2200 for size in Counter(shard for *_, shard in rows).values()
    )


def test_write_shards_writes_each_edge_case_row_once(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b"), (3, "x")]
    docs = with_conflicting_columns(table(spark, rows), "slot", "shard", "owners")
    shard_table = ShardTable.fill(3, size=7)
    written_df = write_shards(docs, str(tmp_path / "shards"), shard_table)
    assert collect_sorted_rows(written_df.drop("slot", "shard")) == collect_sorted_rows(
        docs.drop("slot", "shard")
    )
    assignments = {*collect_sorted_rows(written_df.select("doc_id", "shard"))}
    assert len(assignments) == len(EDGE_CASE_TEXTS) + 1
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={shard}" for _, shard in assignments
    }
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(tmp_path / "shards"), shard_table)
    assert (
        collect_sorted_rows(
            write_shards(docs.limit(0), str(tmp_path / "none"), shard_table)
        )
        == []
    )
