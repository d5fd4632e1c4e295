"""Find 'See also' links: each page's nearest neighbours by cosine similarity of their full TF-IDF vectors.

Pages are compared in tiles of bounded size, so the cost of each pass is linear in the number of pages. Tiles
group pages that share a high-weight term and, from the second pass on, the neighbours of one page (NN-Descent;
Dong, Charikar and Li, 2011). Passes repeat until the target recall is reached on a sample of pages searched
by brute force. The set of links is approximate, but their similarities are exact.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from pagesift.functions.ordering import highest
from pagesift.operators.blocks import choose_block_count
from pagesift.operators.indexing import Vocabulary
from pagesift.operators.joins import balanced_join
from pagesift.operators.neighbours import (
    TILE_SIDE,
    best_in_tiles,
    best_partners,
    exact_for_sample,
)
from pagesift.operators.ranks import rank_rows, top_n_per_group
from pagesift.sources.scratch import (
    materialize,
    materialize_bucketed,
    release,
    row_count,
    scratch_step,
)

# A term is heavy in a page if it reaches HEAVY_WEIGHT in the page's unit vector or is in its top ALWAYS_HEAVY terms.
# Each pass multiplies the weight threshold by WIDENING and includes one more top term.
HEAVY_WEIGHT = 0.2
ALWAYS_HEAVY = 3
WIDENING = 0.85
# Links retained per page during the search, which gives its neighbours more candidates to compare.
WORKING_LINKS = 16
MAX_PASSES = 30

_STRIP_TERMS = 4_096


def find_related_pages(
    weights: DataFrame,
    limit: int = 5,
    min_similarity: float = 0.3,
    recall: float = 0.96,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return up to `limit` links per page at or above `min_similarity`: `(doc_id, related_doc_id, similarity, rank)`.

    Pages with identical vectors are deduplicated for the search. Raises RuntimeError if the measured recall
    does not reach `recall` within `MAX_PASSES` passes.
    """
    pages, scales = _pack_vectors(weights)
    canonical_ids = materialize(pages.groupBy("content").agg(F.min("id").alias("id")))
    content_hashes = pages.selectExpr("content", "id AS doc_id")
    id_mapping = materialize(
        balanced_join(content_hashes, canonical_ids, "content").drop("content")
    )
    vectors = balanced_join(pages, canonical_ids, "id", "left_semi").drop("content")
    working_limit = max(limit, WORKING_LINKS)

    def score_tiles(tile_assignments: DataFrame) -> DataFrame:
        compact_vectors = vectors.select("id", "numbers", "shares", "length")
        return best_in_tiles(
            tile_assignments,
            compact_vectors,
            partial(_make_sparse_multiplier, scales),
            working_limit,
            min_similarity,
        )

    ground_truth = exact_for_sample(canonical_ids, canonical_ids, score_tiles, limit)
    links = ground_truth.limit(0)
    for iteration in range(MAX_PASSES):
        with scratch_step(weights.sparkSession) as retain:
            tile_assignments = _assign_tiles_by_term(
                vectors, iteration, tile_side
            ).unionByName(_assign_tiles_by_neighbour(links, working_limit))
            previous_links, links = links, retain(
                best_partners(
                    links.drop("rank").unionByName(score_tiles(tile_assignments)),
                    working_limit,
                )
            )
        release(previous_links)
        if _count_true_positives(links, ground_truth) >= recall * row_count(
            ground_truth
        ):
            return _expand_links_to_duplicates(
                links.filter(col("rank") <= limit), id_mapping, limit
            )
    raise RuntimeError(
        f"The links had not reached a recall of {recall} after {MAX_PASSES} passes."
    )


def _pack_vectors(weights: DataFrame) -> tuple[DataFrame, pa.Table]:
    """Pack each page into one row: hashed `terms` by descending weight, `weights`, L2 `length` and a `content` hash.

    The rows are bucketed by `id`, so joins on it do not shuffle them. Pages are sent to tiles in a compact encoding:
    `numbers` holds the term ids and `shares` the weights divided by `idf`, which mostly repeat and compress well.
    Term ids are assigned in `idf` order, so the returned lookup table needs only the `first` id for each `idf` value.
    """
    scale = (
        when(col("idf") > 0, col("idf")).otherwise(1.0)
        if "idf" in weights.columns
        else lit(1.0)
    )
    cells = weights.filter("weight > 0").select(
        col("doc_id").alias("id"), "term", "weight", scale.alias("idf")
    )
    term_stats = cells.groupBy("term").agg(
        count("*").alias("df"), F.max("idf").alias("idf")
    )
    vocabulary = Vocabulary(
        materialize(rank_rows(term_stats, [], [asc("idf"), asc("term")]))
    )
    scales = (
        vocabulary.terms.groupBy("idf")
        .agg(F.min("rank").alias("first"))
        .toArrow()
        .sort_by("first")
    )

    num_buckets = choose_block_count(weights.sparkSession, vocabulary.cell_count // 4)
    cell = struct("weight", xxhash64("term").alias("term"), "rank", "share")
    pages = (
        vocabulary.attach(cells.drop("idf"))
        .selectExpr("id", "term", "weight", "rank", "weight / idf AS share")
        .repartition(num_buckets, "id")
        .groupBy("id")
        .agg(
            sort_array(collect_list(cell), asc=False).alias("cells"),
            sqrt(F.sum(col("weight") * col("weight"))).alias("length"),
        )
        .selectExpr(
            *(
                "id",
                "cells.term AS terms",
                "cells.weight AS weights",
                "length",
                "xxhash64(cells) AS content",
            ),
            *("cells.rank AS numbers", "cells.share AS shares"),
        )
    )
    return materialize_bucketed(pages, "id", num_buckets, dealt=True), scales


def _assign_tiles_by_term(
    vectors: DataFrame, iteration: int, tile_side: int
) -> DataFrame:
    """Split each heavy term's pages into evenly sized tiles, grouping similar pages by a MinHash reseeded per pass."""
    is_heavy = f"place < {ALWAYS_HEAVY + iteration} OR weights[place] >= {HEAVY_WEIGHT * WIDENING**iteration}D * length"
    heavy_terms = vectors.selectExpr(
        "id", f"filter(terms, (term, place) -> {is_heavy}) AS heavy"
    ).selectExpr(
        "id",
        f"array_min(transform(heavy, term -> xxhash64(term, {iteration}))) AS profile",
        "explode(heavy) AS term",
    )
    ranked = rank_rows(
        heavy_terms,
        ["term"],
        [asc("profile"), xxhash64("id", "term", lit(iteration)).asc()],
    )
    page_counts = (
        heavy_terms.groupBy("term").agg(count("*").alias("pages")).filter("pages > 1")
    )
    tile_expr = (
        f"xxhash64(term, floor((rank - 1) * ceil(pages / {tile_side}) / pages)) AS tile"
    )
    return balanced_join(ranked, page_counts, "term").selectExpr(
        tile_expr, "id", "true AS asks", "true AS offers"
    )


def _assign_tiles_by_neighbour(links: DataFrame, kept: int) -> DataFrame:
    """Build one tile per page, containing the page, its neighbours and its `kept` nearest reverse neighbours."""
    reverse_links = top_n_per_group(
        links.drop("rank"), ["partner_id"], highest("similarity", then="id"), kept
    )
    neighbours = links.selectExpr("id AS hub", "partner_id AS id").union(
        reverse_links.select("partner_id", "id")
    )
    tile_assignments = neighbours.selectExpr(
        "xxhash64(hub) AS tile", "explode(array(hub, id)) AS id"
    ).distinct()
    return tile_assignments.withColumns({"asks": lit(True), "offers": lit(True)})


def _count_true_positives(links: DataFrame, ground_truth: DataFrame) -> int:
    """Count the ground-truth links that were found. A link whose similarity ties with a true link also counts."""
    thresholds = ground_truth.groupBy("id").agg(
        F.min("similarity").alias("bar"), count("*").alias("wanted")
    )
    return (
        links.join(broadcast(thresholds), "id")
        .filter("rank <= wanted AND similarity >= bar - 1e-12")
        .count()
    )


def _expand_links_to_duplicates(
    links: DataFrame, id_mapping: DataFrame, limit: int
) -> DataFrame:
    """Link each page to its own duplicates first, then to its canonical page's neighbours and their duplicates."""
    top_duplicates = top_n_per_group(id_mapping, ["id"], [asc("doc_id")], limit + 1)
    self_links = id_mapping.filter("doc_id = id").selectExpr(
        "id", "id AS partner_id", "1D AS similarity"
    )
    targets = top_duplicates.selectExpr("id AS partner_id", "doc_id AS related_doc_id")
    order_by = highest("similarity", then="related_doc_id")
    candidates = balanced_join(
        links.drop("rank").unionByName(self_links), targets, "partner_id"
    )
    top_candidates = top_n_per_group(candidates, ["id"], order_by, limit + 1).select(
        "id", "related_doc_id", "similarity"
    )
    expanded_links = (
        balanced_join(id_mapping, top_candidates, "id")
        .filter("doc_id != related_doc_id")
        .drop("id")
    )
    return top_n_per_group(expanded_links, ["doc_id"], order_by, limit)


def _make_sparse_multiplier(
    scales: pa.Table, table: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    term_id_lists = table["numbers"].combine_chunks()
    sizes = term_id_lists.value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    term_ids = term_id_lists.flatten().to_numpy()
    idf = scales["idf"].to_numpy()[
        np.searchsorted(scales["first"].to_numpy(), term_ids, side="right") - 1
    ]
    values = (
        table["shares"].combine_chunks().flatten().to_numpy()
        * idf
        / np.repeat(table["length"].to_numpy(), sizes)
    )

    def multiply(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the tile's dot products over terms shared by two or more pages, one dense block of terms at a time."""
        pages = np.union1d(rows, columns)
        row_indices = np.repeat(np.arange(len(pages)), sizes[pages])
        cell_indices = (offsets[pages] + sizes[pages] - np.cumsum(sizes[pages]))[
            row_indices
        ] + np.arange(len(row_indices))
        _, inverse, doc_freqs = np.unique(
            term_ids[cell_indices], return_inverse=True, return_counts=True
        )
        shared_count = np.count_nonzero(doc_freqs > 1)
        col_indices = np.where(doc_freqs > 1, np.cumsum(doc_freqs > 1) - 1, -1)[inverse]
        products = np.zeros((len(rows), len(columns)))
        for start in range(0, shared_count, _STRIP_TERMS):
            block = np.zeros((len(pages), min(_STRIP_TERMS, shared_count - start)))
            in_block = (col_indices >= start) & (col_indices < start + _STRIP_TERMS)
            block[row_indices[in_block], col_indices[in_block] - start] = values[
                cell_indices[in_block]
            ]
            products += (
                block[np.searchsorted(pages, rows)]
                @ block[np.searchsorted(pages, columns)].T
            )
        return products

    return multiply
