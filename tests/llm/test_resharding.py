import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staycast.llm.queries import resharded_documents
from staycast.llm.resharding import Shards
from staycast.llm.transfers import Transfer, even_capacities, plan_transfers
from tests.comparison import assert_same_rows
from tests.conditions import override_conf
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_text, stored

TEXTS = [*ODD_TEXTS[:8], *(generate_text(n, 5 + n % 30) for n in range(900))]
ROWS = [*enumerate(TEXTS), (None, "no id"), (7, "twice"), (7, "twice")]


@pytest.fixture
def old(spark, folder):
    """Write four skewed shards, with half the rows in shard 0 and one row with a null shard."""
    docs_df = create_documents_df(
        spark, ROWS, "file", "row_no", "document", "size", "slot", "_metadata"
    )
    sharded_df = docs_df.withColumn(
        "shard", F.expr("if(doc_id % 2 = 0, 0, doc_id % 3 + 1)")
    )
    with override_conf(spark, {"spark.sql.files.maxRecordsPerFile": "40"}):
        return Shards.write(sharded_df, folder / "old %41 layout")


@pytest.mark.parametrize("seed", range(20))
def test_transfer_plan_minimizes_data_movement(seed):
    rng = random.Random(seed)
    sizes = {shard: rng.randrange(1000) for shard in rng.sample(range(12), 7)}
    capacities = even_capacities(
        sum(sizes.values()) + seed % 2 * 300, rng.randint(1, 12)
    )
    zones = {shard: rng.choice("abc") for shard in range(12)}
    transfers = plan_transfers(sizes, capacities, zones)
    sent = Counter()
    received = Counter()
    surplus = Counter()
    for source, target, n_bytes in transfers:
        sent[source] += n_bytes
        received[target] += n_bytes
    for shard, zone in zones.items():
        surplus[zone] += sizes.get(shard, 0) - capacities.get(shard, 0)
    assert sent == Counter(sizes) and received <= Counter(capacities)
    moved = sum(t.n_bytes for t in transfers if t.source != t.target)
    assert moved == sum(
        max(size - capacities.get(shard, 0), 0) for shard, size in sizes.items()
    )
    moved_across_zones = sum(
        t.n_bytes for t in transfers if zones[t.source] != zones[t.target]
    )
    assert moved_across_zones == (+surplus).total()


def test_transfer_count_stays_bounded_for_many_shards():
    sizes = {shard: 1000 + shard * 7919 % 1000 for shard in range(10_000)}
    zones = {shard: f"zone {shard % 7}" for shard in range(20_000)}
    transfers = plan_transfers(
        sizes, even_capacities(sum(sizes.values()), 20_000), zones
    )
    assert len(transfers) < 31_000


def test_transfer_plan_requires_sufficient_capacity():
    assert plan_transfers({0: 5}, {0: 3, 1: 9}) == [
        Transfer(0, 0, 3),
        Transfer(0, 1, 2),
    ]
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers({0: 5}, {0: 4})


@pytest.mark.parametrize("n_shards", [2, 7])
def test_reshard_balances_shards_and_preserves_rows(old, folder, n_shards):
    capacities = even_capacities(sum(old.sizes().values()), n_shards)
    new = old.reshard(capacities, folder / "new")
    rows = Shards.open(folder / "new").read().collect()
    slots = defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1 and row.file == "extra"
        slots[row.shard].append(row.slot)
    assert_same_rows([(row.doc_id, row.text) for row in rows], ROWS)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    max_row_size = max(row.size for row in rows)
    assert new.sizes() == pytest.approx(capacities, abs=max_row_size)
    assert old.read().count() == len(ROWS)


def test_only_files_with_outgoing_data_are_rewritten(old, folder):
    capacities = {**old.sizes(), 0: old.sizes()[0] - 500, 4: 500}
    new = old.reshard(capacities, folder / "new")
    rewritten = set(old.files) - set(new.files)
    assert {entry.shard for entry in rewritten} == {0} and len(rewritten) <= 2
    assert new.reshard(new.sizes(), folder / "same").files == new.files


def test_resharding_existing_table_reuses_unmoved_files(spark, folder):
    table_dir = folder / "a table"
    table_dir.write_table(
        create_documents_df(spark, ROWS, "file", "size", "shard", "slot").repartition(6)
    )
    old = Shards.adopt(table_dir, folder / "old")
    assert [entry.shard for entry in old.files] == list(range(6))
    assert [path.name for path in (folder / "old").glob("*")] == ["manifest.json"]
    capacities = even_capacities(sum(old.sizes().values()), 3)
    new = old.reshard(capacities, folder / "new")
    rows = new.read().collect()
    assert new.files[:3] == old.files[:3]
    assert new.sizes() == pytest.approx(
        capacities, abs=2 * max(row.size for row in rows)
    )
    assert_same_rows([(row.doc_id, row.text) for row in rows], ROWS)
    assert_same_rows(table_dir.read_table().select("doc_id", "text"), ROWS)


def test_file_with_many_row_ranges_is_split_by_cumulative_size(spark, folder):
    (folder / "table").write_table(create_documents_df(spark, ROWS).coalesce(1))
    old = Shards.adopt(folder / "table", folder / "old")
    split_offset = old.sizes()[0] // 3
    total = old.sizes()[0]
    new = old.reshard(
        {0: split_offset, 1: total - split_offset}, folder / "new", rows_per_stretch=7
    )
    expected, offset = [], 0
    for row in old.read().orderBy("slot").collect():
        expected.append((row.doc_id, int(offset + row.size / 2 >= split_offset)))
        offset += row.size
    assert_same_rows(new.read().select("doc_id", "shard"), expected)


def test_query_assigns_all_documents_to_eight_balanced_shards(spark, medium_dir):
    rows = resharded_documents(spark, medium_dir).collect()
    sizes, slots = Counter(), defaultdict(set)
    texts = [
        (n, text.encode())
        for n, text in stored(medium_dir, "documents", "doc_id", "text")
    ]
    expected = [(n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].add(row.slot)
    assert (
        sum(max(shard_slots) + 1 for shard_slots in slots.values())
        == sum(map(len, slots.values()))
        == len(rows)
    )
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 8) <= max_row_size / 2 for shard in range(8)
    )


def test_query_returns_no_rows_for_empty_table(spark, folder):
    (folder / "documents.parquet").write_table(create_documents_df(spark, []))
    assert resharded_documents(spark, folder.uri).isEmpty()


def test_document_larger_than_shard_is_not_split(spark, folder):
    docs_df = create_documents_df(spark, [(1, ODD_TEXTS[-1]), (2, None)]).withColumn(
        "shard", F.lit(0)
    )
    new = Shards.write(docs_df, folder / "old").reshard(
        even_capacities(70_002, 4), folder / "new"
    )
    assert_same_rows(new.read().select("doc_id", "size"), [(1, 70_001), (2, 1)])


def test_resharding_empty_input_returns_no_rows(spark, folder):
    old = Shards.write(
        create_documents_df(spark, []).withColumn("shard", F.lit(0)), folder / "old"
    )
    assert old.reshard(even_capacities(0, 8), folder / "new").read().isEmpty()
