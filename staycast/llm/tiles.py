"""Split arbitrarily large buckets into tiles for pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.frames import join_aggregate


def assign_candidate_tiles(
    members: DataFrame, bucket_col: str, id_col: str, block_size: int
) -> DataFrame:
    """Return one row per member and tile, for buckets that contain more than one `group`.

    Each bucket is hash-partitioned into blocks of about `block_size` rows; a tile is a pair of
    blocks. Adds the member's `block` and the tile's `low_block` and `high_block`. Every cross-group
    pair is covered by exactly one tile. If a bucket needs multiple blocks, its largest group gets
    dedicated blocks that are never paired with each other, so a heavily skewed group is replicated
    only once per block of minority-group members.
    """
    mixed_buckets_df = (
        members.groupBy(bucket_col, "group")
        .agg(F.count("*").alias("n"))
        .groupBy(bucket_col)
        .agg(F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("total"))
        .filter("largest.n < total")
        .withColumn("set_apart", F.when(F.col("total") > block_size, F.col("largest")))
        .selectExpr(
            bucket_col,
            "set_apart.group AS main",
            f"int(ceil(coalesce(set_apart.n, 0) / {block_size})) AS main_blocks",
            f"int(ceil((total - coalesce(set_apart.n, 0)) / {block_size})) AS stray_blocks",
        )
    )
    is_minority = ~F.col("group").eqNullSafe(F.col("main"))
    id_hash = F.hash(id_col)
    minority_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(is_minority, F.pmod(id_hash, minority_blocks)).otherwise(
        minority_blocks + F.pmod(id_hash, main_blocks)
    )
    n_tiles = F.when(is_minority, minority_blocks + main_blocks).otherwise(
        minority_blocks
    )
    return (
        join_aggregate(members, mixed_buckets_df, bucket_col)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            *members.columns,
            block.alias("block"),
            F.least(block, "other_block").alias("low_block"),
            F.greatest(block, "other_block").alias("high_block"),
        )
    )
