from collections import Counter, defaultdict
from itertools import combinations

from staycast.llm.tiles import assign_candidate_tiles
from tests.llm.corpus import table


def test_cross_group_pairs_are_generated_exactly_once(spark):
    multi_group_rows = [
        (1, member, member if member < 30 else 99) for member in range(400)
    ]
    single_group_rows = [(2, member, 99) for member in range(400)]
    members_df = table(
        spark, multi_group_rows + single_group_rows, "bucket int, id int, group int"
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for row in assign_candidate_tiles(
        members_df, "bucket", "id", block_size=20
    ).collect():
        tiles[row.bucket, row.low_block, row.high_block].append(row)
    for (_, low_block, high_block), rows in tiles.items():
        for left, right in combinations(sorted(rows), 2):
            if low_block == high_block or left.block != right.block:
                pair_counts[left.id, right.id] += 1
    assert pair_counts == {
        pair: 1 for pair in combinations(range(400), 2) if pair[0] < 30
    }
    assert max(map(len, tiles.values())) < 60
