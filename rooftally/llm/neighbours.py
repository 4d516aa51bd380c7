"""Batch approximate nearest neighbour search by inner product.

Vectors are partitioned into blocks. Each block's collision index is built once and written to a
file in a shared folder, so a search shuffles only the queries. Each query first searches the block
best aligned with it to get a score threshold, then only the blocks whose bounding cones could reach
that threshold.
"""

import dataclasses
import functools
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.llm.batches import to_list_array
from rooftally.llm.collision_index import (
    CollisionCountingConfig,
    CollisionIndex,
    IndexSearcher,
)
from rooftally.llm.files import published, read_bytes
from rooftally.llm.vector_blocks import BlockingConfig, Cone, assign_blocks
from rooftally.llm.vectors import to_matrix, is_valid_vector
from rooftally.operators.frames import spread_by, get_parallelism
from rooftally.operators.ranking import top_rows_per_group
from rooftally.operators.tiles import compare_in_tiles
from rooftally.sources.folders import Folder
from rooftally.sources.scratch import materialize, new_scratch_path

CONES_SCHEMA = "block string, embedding array<double>, angle double, length double"
SETTINGS_FILE = "index.json"
# Number of queries, and of cones, compared in one tile.
TILE_ROWS = 1024
VISITS_PER_TASK = 100_000


@dataclass(frozen=True)
class NeighbourIndex:
    """The location of an index's files and the settings used to build them."""

    folder: str
    settings: CollisionCountingConfig

    def cones(self, spark: SparkSession) -> DataFrame:
        """Read the bounding cone of each `block`. The `embedding` column holds the cone's axis."""
        return spark.read.schema(CONES_SCHEMA).parquet(f"{self.folder}/cones")

    def block_file(self, block: str) -> str:
        return f"{self.folder}/blocks/{block}.npz"


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    config: CollisionCountingConfig = CollisionCountingConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Run `search_index` on a temporary index of `vectors`, kept until the application ends."""
    index = build_index(
        vectors, new_scratch_path(vectors.sparkSession), config, blocking
    )
    return search_index(queries, index, count)


def build_index(
    vectors: DataFrame,
    folder: str,
    config: CollisionCountingConfig = CollisionCountingConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> NeighbourIndex:
    """Index every `embedding` by `vec_id` in `folder`, which must be new and on shared storage.

    Skips rows with a null id and vectors that are null, zero, or contain a null or non-finite
    component. Other columns are ignored. Empty input produces an index that returns no results.
    """
    output_folder = Folder(vectors.sparkSession, folder)
    if output_folder.last("*"):
        raise FileExistsError(f"{output_folder.location} is not empty")
    index = NeighbourIndex(output_folder.location, config)

    def write_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        # Sort so that a retried task builds the same index regardless of input order.
        block = key[0].as_py()
        rows = rows.sort_by("vec_id")
        matrix = to_matrix(rows["embedding"], data_type=None)
        projections = config.lines(matrix.shape[1])
        with published(index.block_file(block)) as file:
            file.write(
                CollisionIndex.build(
                    rows["vec_id"].to_numpy(), matrix, projections
                ).to_bytes()
            )
        axis, angle, length = Cone.around(matrix.astype(np.float64))
        return pa.table(
            dict(block=[block], embedding=[axis], angle=[angle], length=[length])
        )

    blocks = spread_by(
        assign_blocks(_filter_valid_vectors(vectors), blocking), "block"
    ).groupBy("block")
    blocks.applyInArrow(write_block, CONES_SCHEMA).write.parquet(
        f"{index.folder}/cones"
    )
    output_folder.publish_text(SETTINGS_FILE, json.dumps(dataclasses.asdict(config)))
    return index


def load_index(spark: SparkSession, folder: str) -> NeighbourIndex:
    """Load a completed index that `build_index` wrote to `folder`."""
    index_folder = Folder(spark, folder)
    config = CollisionCountingConfig(
        **json.loads(index_folder.read_text(SETTINGS_FILE))
    )
    return NeighbourIndex(index_folder.location, config)


def search_index(queries: DataFrame, index: NeighbourIndex, count: int) -> DataFrame:
    """Return the top `count` matches per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` follows the same input rules as the vectors in `build_index`, and empty input returns
    no rows. The score is the exact inner product in double precision, with ties broken by smaller
    id. A query can match any vector with the same dimension and a different id, and returns all of
    them if there are at most `count`. Duplicate queries are answered once, whereas each duplicate
    of an indexed vector takes its own rank.
    """
    valid_queries = _filter_valid_vectors(queries).withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    numbered = valid_queries.distinct().withColumn(
        "node", F.monotonically_increasing_id()
    )
    unique_queries = materialize(numbered.withColumnRenamed("vec_id", "query_id"))
    cones = index.cones(queries.sparkSession)

    routed_queries = materialize(
        unique_queries.join(_select_primary_blocks(unique_queries, cones), "node")
    )
    primary_matches = materialize(
        _visit(routed_queries.withColumn("floor", F.lit(-math.inf)), index, count)
    )
    threshold = F.when(F.count("*") == count, F.min("score")).alias("floor")
    with_thresholds = routed_queries.join(
        primary_matches.groupBy("node").agg(threshold), "node", "left"
    )
    with_thresholds = materialize(
        with_thresholds.withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
    )
    additional_matches = _visit(
        materialize(_select_additional_blocks(with_thresholds, cones)), index, count
    )

    order_by = [F.desc("score"), "vec_id"]
    top_matches = top_rows_per_group(
        primary_matches.union(additional_matches), ["node"], order_by, count
    )
    return top_matches.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(F.col("vec_id").cast("bigint"), "embedding")
    return vectors.where(F.isnotnull("vec_id") & is_valid_vector("embedding"))


def _select_primary_blocks(queries: DataFrame, cones: DataFrame) -> DataFrame:
    """Return each query's `node`, with `blocks` holding only the block whose axis scores highest."""

    def select_blocks(queries: pa.Table, blocks: pa.Array, cone: Cone) -> dict:
        scores = to_matrix(queries["embedding"]) @ cone.axis.T * cone.length
        return {"score": scores.max(axis=1), "home": blocks.take(scores.argmax(axis=1))}

    best_per_tile = _join_cone_tiles(
        queries, cones, ["node"], select_blocks, "score double, home string"
    )
    primary_block = F.max(F.struct("score", "home"))["home"]
    return best_per_tile.groupBy("node").agg(F.array(primary_block).alias("blocks"))


def _select_additional_blocks(queries: DataFrame, cones: DataFrame) -> DataFrame:
    """Set `blocks` to the non-primary blocks that could reach a query's `floor`, one row per tile."""

    def select_blocks(queries: pa.Table, blocks: pa.Array, cone: Cone) -> dict:
        upper_bounds = cone.best_scores(to_matrix(queries["embedding"]))
        primary_blocks = (
            queries["blocks"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        is_candidate = upper_bounds >= queries["floor"].to_numpy()[:, None]
        is_candidate &= primary_blocks[:, None] != blocks.to_numpy(zero_copy_only=False)
        return {
            "blocks": to_list_array(
                blocks.take(is_candidate.nonzero()[1]), is_candidate.sum(axis=1)
            )
        }

    passthrough_cols = queries.drop("blocks").columns
    candidates = _join_cone_tiles(
        queries, cones, passthrough_cols, select_blocks, "blocks array<string>"
    )
    return candidates.where(F.size("blocks") > 0)


def _join_cone_tiles(
    queries: DataFrame,
    cones: DataFrame,
    passthrough_cols: list[str],
    select_blocks: Callable,
    ddl: str,
) -> DataFrame:
    """Return `passthrough_cols` and the `ddl` columns from `select_blocks`, per query and cone tile."""
    schema = StructType(
        [*queries.select(passthrough_cols).schema, *StructType.fromDDL(ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        probes, targets = tile.filter(tile["is_probe"]), tile.filter(tile["is_target"])
        if not len(probes) or not len(targets):
            return arrow_schema.empty_table()
        targets = targets.sort_by("block")
        cone_params = (targets[name].to_numpy() for name in ("angle", "length"))
        cone = Cone(to_matrix(targets["embedding"]), *cone_params)
        computed_cols = select_blocks(probes, targets["block"].combine_chunks(), cone)
        return pa.table(
            {name: probes[name] for name in passthrough_cols} | computed_cols
        ).cast(arrow_schema)

    members = queries.withColumn("is_probe", F.lit(True)).unionByName(
        cones.withColumns({"node": F.xxhash64("block"), "is_probe": F.lit(False)}),
        allowMissingColumns=True,
    )
    tile_input = members.withColumns(
        {"group": F.size("embedding"), "is_target": ~F.col("is_probe")}
    )
    return compare_in_tiles(
        tile_input, F.lit(1 / TILE_ROWS), compare_tile, schema.toDDL()
    )


def _visit(queries: DataFrame, index: NeighbourIndex, count: int) -> DataFrame:
    """Search the `blocks` of each of the materialized `queries` for scores of at least `floor`.

    Query-block pairs are range partitioned evenly, so many tasks search a hot block in parallel.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_projections = functools.cache(index.settings.lines)

        @functools.lru_cache(maxsize=1)
        def load_searcher(block: str) -> IndexSearcher:
            block_index = CollisionIndex.from_bytes(read_bytes(index.block_file(block)))
            return IndexSearcher(
                block_index,
                get_projections(block_index.vectors.shape[1]),
                index.settings,
            )

        for batch in batches:
            query_cols = (
                batch[name].to_pylist() for name in ("block", "query_id", "floor")
            )
            results = [
                load_searcher(block).search(
                    query_id, query.values.to_numpy(), count, threshold
                )
                for query, block, query_id, threshold in zip(
                    batch["embedding"], *query_cols
                )
            ]
            ids, scores, *_ = zip(*results)
            row_indices = np.repeat(np.arange(len(batch)), list(map(len, ids)))
            matches = batch.select(["node", "query_id"]).take(row_indices)
            matches = matches.append_column("vec_id", pa.array(np.concatenate(ids)))
            yield matches.append_column("score", pa.array(np.concatenate(scores)))

    num_pairs = queries.agg(F.sum(F.size("blocks"))).first()[0] or 0
    num_partitions = max(
        get_parallelism(queries), math.ceil(num_pairs / VISITS_PER_TASK)
    )
    query_blocks = queries.withColumn("block", F.explode("blocks")).drop("blocks")
    partitioned = query_blocks.repartitionByRange(
        num_partitions, "block", "node"
    ).sortWithinPartitions("block")
    return partitioned.mapInArrow(
        search_partition, "node bigint, query_id bigint, vec_id bigint, score double"
    )
