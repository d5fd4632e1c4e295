"""A sparse matrix partitioned into row blocks, for iterative algorithms that multiply it repeatedly.

The cells are packed and bucketed once, so only the model is transferred afterwards. Blocks with the same
bucket key (`slot`) form a block group, which receives one model row and emits one partial sum per term.
A small model is broadcast in full. For a large model, only the terms used by the most block groups are
broadcast and the rest are shuffled to the groups that need them, so neither the matrix nor the model has
to fit on a single machine.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagesift.functions.arrays import array_literal
from pagesift.operators.dense import to_vectors
from pagesift.operators.indexing import Index
from pagesift.operators.joins import balanced_join, prepare_lookup_side
from pagesift.operators.lanes import stream_cogroup
from pagesift.operators.partitioning import task_count
from pagesift.operators.sparse import SparseRows, pack_pages
from pagesift.settings import get_broadcast_threshold, rows_per_task
from pagesift.sources.scratch import (
    is_broadcastable,
    materialize,
    materialize_bucketed,
    avg_row_bytes,
    row_count,
)

Columns = Mapping[str, np.ndarray | pa.Array]
Task = Callable[[SparseRows, pa.Table], Columns]
SumTask = Callable[[SparseRows, pa.Table | None], np.ndarray]
LaneTask = Callable[[SparseRows, Iterator[pa.Table]], Iterator[Columns]]

BLOCKS_PER_GROUP = 16
# Partial sums may use single precision once their row count exceeds this multiple of `rows_per_task`.
MANY_SUMS = 4

# Decoded broadcast rows may take up this multiple of the broadcast threshold, which applies to file sizes.
_SHARED_EXPANSION = 4
_ARRAYS = {
    "row_ids": np.int64,
    "starts": np.int64,
    "columns": np.int32,
    "values": np.float64,
    "meaningful": np.bool_,
}
_BUCKET_KEY_CANDIDATES = 64
_BATCH_ROWS = 10_000


def choose_block_count(spark: SparkSession, cell_count: int) -> int:
    """Return a block count that uses every core and keeps each block within `rows_per_task`."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(cell_count / rows_per_task(spark)),
    )


def pack_blocks(
    pages: DataFrame, blocks: Column, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Hash-partition each group's packed pages into `blocks` blocks and aggregate each block into one row."""
    keys = (*group_cols, "block")
    assigned = pages.withColumn("block", pmod(xxhash64("doc_id"), blocks))
    return _aggregate_blocks(
        assigned.repartition(task_count(pages.sparkSession), *keys), keys
    )


def _aggregate_blocks(pages: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    def pack_block(table: pa.Table) -> pa.Table:
        rows = SparseRows.from_pages(table)
        arrays = {
            name: [getattr(rows, name).astype(dtype).tobytes()]
            for name, dtype in _ARRAYS.items()
        }
        terms = pa.ListArray.from_arrays([0, len(rows.terms)], rows.terms)
        return pa.table(
            {**{key: table[key][:1] for key in keys}, **arrays, "terms": terms}
        )

    fields = [
        *(f"{key} bigint" for key in keys),
        *(f"{name} binary" for name in _ARRAYS),
        "terms array<string>",
    ]
    return pages.groupBy(*keys).applyInArrow(pack_block, ", ".join(fields))


class _BlockGroup:
    """Task-local view of the blocks that share a bucket key, with their distinct `terms`."""

    def __init__(self, blocks: pa.Table, model: pa.Table | None):
        encoded = pc.list_flatten(blocks["terms"]).combine_chunks().dictionary_encode()
        self.terms = encoded.dictionary
        self._blocks = blocks
        self._model = model
        self._places = np.split(
            encoded.indices.to_numpy(),
            np.cumsum(pc.list_value_length(blocks["terms"]))[:-1],
        )

    def __iter__(self) -> Iterator[tuple[SparseRows, pa.Table | None, np.ndarray]]:
        """Yield each block, the model rows for its terms, and the indices of its terms in the group's `terms`."""
        model, entries = self._model, None
        model_rows = (
            None
            if model is None
            else pc.index_in(self.terms, model["term"]).fill_null(-1).to_numpy()
        )
        for i, term_indices in enumerate(self._places):
            if model is not None:
                columns = np.flatnonzero(model_rows[term_indices] >= 0)
                entries = (
                    model.drop("term")
                    .take(model_rows[term_indices[columns]])
                    .append_column("column", [columns])
                )
            yield _unpack_block(self._blocks.slice(i, 1)), entries, term_indices


@dataclass(frozen=True)
class BlockMatrix:
    """Materialized row `blocks`, bucketed by `slot`. `uses` maps each term to the `slots` that contain it."""

    blocks: DataFrame
    uses: DataFrame

    @classmethod
    def of_index(cls, index: Index) -> "BlockMatrix":
        """Build a matrix from the positive TF-IDF weights of a corpus."""
        vocabulary = index.vocabulary
        return cls.of_cells(
            index.weights.where("idf > 0"),
            vocabulary.cell_count,
            row_count(vocabulary.terms),
        )

    @classmethod
    def of_cells(
        cls, cells: DataFrame, cell_count: int, term_count: int = 1
    ) -> "BlockMatrix":
        """Build a matrix from about `cell_count` rows of `(doc_id, term, weight)`.

        A very large `term_count` results in fewer blocks per group.
        """
        spark = cells.sparkSession
        cores = spark.sparkContext.defaultParallelism
        target_blocks = choose_block_count(spark, cell_count)
        num_buckets = cores * max(1, round(target_blocks / BLOCKS_PER_GROUP / cores))
        slots = _balanced_bucket_keys(
            spark,
            num_buckets,
            math.ceil(choose_block_count(spark, term_count) / num_buckets),
        )
        block = pmod(
            xxhash64("doc_id"), lit(len(slots) * math.ceil(target_blocks / len(slots)))
        )
        slot = array_literal(slots, "bigint")[block % len(slots)]
        partitioned = (
            pack_pages(cells)
            .withColumns({"block": block, "slot": slot})
            .repartition(num_buckets, "slot")
        )
        blocks = materialize_bucketed(
            _aggregate_blocks(partitioned, ("slot", "block")),
            "slot",
            num_buckets,
            dealt=True,
        )
        slot_terms = blocks.select("slot", explode("terms").alias("term")).distinct()
        return cls(
            blocks,
            materialize(
                slot_terms.groupBy("term").agg(collect_list("slot").alias("slots"))
            ),
        )

    @cached_property
    def count(self) -> int:
        """The number of blocks."""
        return self.blocks.count()

    def each(self, func: Callable[[SparseRows], Columns], schema: str) -> DataFrame:
        """Apply `func` to each block. It must return columns matching `schema`."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield pa.record_batch(func(_unpack_block(batch.slice(i, 1))))

        return self.blocks.mapInArrow(map_blocks, schema)

    def apply(self, by_term: DataFrame, func: Task, schema: str) -> DataFrame:
        """Like `each`, but also pass `func` the block's rows of `by_term`, with `term` replaced by a `column` index."""

        def map_group(group: _BlockGroup) -> pa.Table:
            return pa.concat_tables(
                pa.table(func(rows, entries)) for rows, entries, _ in group
            )

        return self._on_shelves(by_term, map_group, schema)

    def partial_sums(
        self, by_term: DataFrame | None, func: SumTask, width: int, coarse: bool = False
    ) -> DataFrame:
        """Like `apply`, but sum the `width` values `func` returns per term into `(term, vector)` rows per block group.

        With `coarse`, large outputs are rounded to single precision, which halves their size.
        """
        use_float32 = coarse and self._sum_count > MANY_SUMS * rows_per_task(
            self.blocks.sparkSession
        )

        def sum_group(group: _BlockGroup) -> pa.Table:
            sums = np.zeros((len(group.terms), width))
            for rows, entries, term_indices in group:
                sums[term_indices] += func(rows, entries)
            return pa.table(
                {
                    "term": group.terms,
                    "vector": to_vectors(
                        sums, np.float32 if use_float32 else np.float64
                    ),
                }
            )

        return self._on_shelves(
            by_term,
            sum_group,
            f"term string, vector array<{'float' if use_float32 else 'double'}>",
        )

    def _on_shelves(
        self,
        by_term: DataFrame | None,
        func: Callable[[_BlockGroup], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_group(blocks: pa.Table, model: pa.Table | None) -> pa.Table:
            result = func(_BlockGroup(blocks, model))
            return pa.Table.from_batches(result.to_batches(_BATCH_ROWS), result.schema)

        grouped = self.blocks.groupBy("slot")
        if by_term is None:
            return grouped.applyInArrow(
                lambda blocks: process_group(blocks, None), schema
            )
        broadcast_df, shuffle_df = self._split(materialize(by_term))
        broadcast_model = by_term.sparkSession.sparkContext.broadcast(
            broadcast_df.toArrow().combine_chunks()
        )
        if shuffle_df is None:
            return grouped.applyInArrow(
                lambda blocks: process_group(blocks, broadcast_model.value), schema
            )

        def process_cogroup(blocks: pa.Table, local_model: pa.Table) -> pa.Table:
            local_model = local_model.select(broadcast_model.value.column_names).cast(
                broadcast_model.value.schema
            )
            return process_group(
                blocks,
                pa.concat_tables([broadcast_model.value, local_model]).combine_chunks(),
            )

        return grouped.cogroup(shuffle_df.groupBy("slot")).applyInArrow(
            process_cogroup, schema
        )

    def _split(self, by_term: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split a materialized model into rows to broadcast and any rows to shuffle, replicated for each `slot`."""
        if is_broadcastable(by_term):
            return by_term, None
        remaining_bytes = _SHARED_EXPANSION * get_broadcast_threshold(
            by_term.sparkSession
        )
        slot_threshold = 1
        for slot_count, term_count in self._terms_by_spread:
            remaining_bytes -= term_count * avg_row_bytes(by_term)
            if remaining_bytes < 0:
                slot_threshold = slot_count
                break
        common_terms = broadcast(
            self.uses.where(size("slots") > slot_threshold).select("term")
        )
        remaining_df = by_term.join(common_terms, "term", "left_anti").join(
            prepare_lookup_side(self.uses), "term"
        )
        shuffle_df = remaining_df.withColumn("slot", explode("slots")).drop("slots")
        return by_term.join(common_terms, "term", "left_semi"), shuffle_df

    @cached_property
    def _terms_by_spread(self) -> list[tuple[int, int]]:
        """Histogram of how many block groups use each term, as `(slot_count, term_count)` in descending order."""
        return sorted(
            map(tuple, self.uses.groupBy(size("slots")).count().collect()), reverse=True
        )

    @property
    def _sum_count(self) -> int:
        return sum(
            slot_count * term_count for slot_count, term_count in self._terms_by_spread
        )


@dataclass(frozen=True)
class GroupedBlocks:
    """Materialized blocks of multiple matrices, one matrix per distinct value of the bigint columns in `groups`."""

    blocks: DataFrame
    count: int
    buckets: int
    groups: tuple[str, ...]

    @classmethod
    def placed(
        cls, blocks: DataFrame, block_count: int, group_cols: tuple[str, ...]
    ) -> "GroupedBlocks":
        """Materialize about `block_count` rows from `pack_blocks`, with one bucket per task and many blocks per bucket.

        Each block gets its own bucket key (`slot`), chosen so that consecutive blocks hash to consecutive buckets.
        With few blocks, plain hash partitioning would leave a third of the tasks idle.
        """
        num_buckets = max(1, min(block_count, task_count(blocks.sparkSession)))
        target_bucket = pmod(
            F.hash(lit(0), *group_cols) + col("block"), lit(num_buckets)
        )
        salts = sequence(lit(1), lit(_BUCKET_KEY_CANDIDATES))
        candidate_keys = transform(
            salts, lambda salt: xxhash64(*group_cols, "block", salt)
        )
        matching_keys = F.filter(
            candidate_keys,
            lambda key: pmod(F.hash(key), lit(num_buckets)) == target_bucket,
        )
        keyed_blocks = blocks.withColumn(
            "slot", coalesce(get(matching_keys, 0), candidate_keys[0])
        )
        return cls(
            materialize_bucketed(keyed_blocks, "slot", num_buckets),
            block_count,
            num_buckets,
            group_cols,
        )

    def stream(self, by_term: DataFrame, func: LaneTask, schema: str) -> DataFrame:
        """Like `BlockMatrix.apply`, for a model too large for one task even when filtered to a single block's terms.

        Model rows are chunked by a zero-based `lane` column. `func` receives one chunk at a time and yields any
        number of results. Columns of `schema` missing from a result are null, and the group columns are prepended.
        """
        group_cols = self.groups
        schema = StructType.fromDDL(self._with_groups(schema))
        arrow_schema = to_arrow_schema(schema)

        def process_block(
            block: pa.Table, chunks: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            for columns in func(_unpack_block(block), chunks):
                num_rows = len(next(iter(columns.values())))
                data = {
                    **columns,
                    **{
                        name: pa.repeat(block[name][0], num_rows) for name in group_cols
                    },
                }
                yield pa.record_batch(
                    [
                        data.get(field.name, pa.nulls(num_rows, field.type))
                        for field in arrow_schema
                    ],
                    arrow_schema,
                )

        return stream_cogroup(
            self.blocks,
            "slot",
            self.buckets,
            self._dealt_to_blocks(by_term),
            process_block,
            schema,
        )

    def _with_groups(self, schema: str) -> str:
        return ", ".join([*(f"{name} bigint" for name in self.groups), schema])

    def _dealt_to_blocks(self, by_term: DataFrame) -> DataFrame:
        """Replicate each `by_term` row for every block containing its term, adding the `slot` and `column` index."""
        # Aliasing makes the key a new column, which cogroup requires when both sides derive from the same table.
        terms = posexplode("terms").alias("column", "term")
        block_terms = self.blocks.select(col("slot").alias("slot"), *self.groups, terms)
        keys = [*self.groups, "term"]
        # A term has one row per block that uses it, so it only becomes a hot key when there are very many blocks.
        may_skew = self.count**2 > rows_per_task(by_term.sparkSession)
        entries = (
            balanced_join(block_terms, by_term, keys)
            if may_skew
            else block_terms.join(prepare_lookup_side(by_term), keys)
        )
        return entries.drop(*keys)


def _balanced_bucket_keys(
    spark: SparkSession, num_buckets: int, keys_per_bucket: int
) -> list[int]:
    """Return keys chosen so that `keys_per_bucket` of them hash to each bucket."""
    keys = spark.range(0, _BUCKET_KEY_CANDIDATES * num_buckets * keys_per_bucket, 1, 1)
    bucket_ids = (
        keys.select(pmod(F.hash("id"), lit(num_buckets))).toArrow()[0].to_numpy()
    )
    order = np.argsort(bucket_ids, kind="stable")
    return (
        order[
            np.searchsorted(bucket_ids[order], np.arange(num_buckets))[:, None]
            + np.arange(keys_per_bucket)
        ]
        .ravel()
        .tolist()
    )


def _unpack_block(block: pa.Table | pa.RecordBatch) -> SparseRows:
    arrays = {
        name: np.frombuffer(block[name][0].as_py(), dtype)
        for name, dtype in _ARRAYS.items()
    }
    return SparseRows(
        **arrays | {"columns": arrays["columns"].astype(np.int64)},
        terms=block["terms"][0].values,
    )
