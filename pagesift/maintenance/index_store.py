"""An index that supports incremental updates and merges without rereading unchanged page bodies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pagesift.maintenance import changes
from pagesift.maintenance.page_store import PageStore
from pagesift.operators.indexing import (
    Index,
    explode_cells,
    count_words,
    term_frequencies,
)
from pagesift.operators.joins import look_up
from pagesift.sources.journal import FULL
from pagesift.sources.scratch import store


class IndexStore(PageStore):
    """A page store that also maintains per-page word counts and corpus-wide term frequencies.

    Weights are not stored, because adding a single page changes all of them. They are derived from the
    counts at read time. Each batch writes its pages' counts and its term frequency deltas in a single
    commit. Pass `fields` to store page columns alongside the counts.
    """

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[str] = ()):
        super().__init__(spark, path, fields)

    def frequencies(self) -> DataFrame:
        """Return the current term frequencies as `(term, df, occurrences)`."""
        return _sum_frequencies(self.journal.read("terms"))

    def index(self, *extra_columns: str) -> Index:
        """Return the current index, including the stored `extra_columns` in its cells."""
        pages = self.pages()
        return Index.of(
            explode_cells(pages, *extra_columns), pages.count(), self.frequencies()
        )

    def replace_with_union(self, sources: Mapping[str, "IndexStore"]) -> None:
        """Overwrite this index with the union of `sources`, recording each page's source name in `origin`.

        If several sources contain the same id, the page from the last source fully replaces the others.
        """
        pages = terms = None
        for origin, source in sources.items():
            source_pages = source.pages().withColumn("origin", lit(origin))
            if pages is None:
                pages = source_pages
                terms = source.journal.read("terms")
                continue
            retractions = _negate_frequencies(
                _compute_frequencies(look_up(pages, source_pages, "doc_id"))
            )
            terms = terms.unionByName(source.journal.read("terms")).unionByName(
                retractions
            )
            pages = changes.exclude_ids(pages, source_pages).unionByName(source_pages)
        self.journal.commit(
            {
                "pages": changes.initial_versions(pages),
                "terms": _sum_frequencies(terms),
            },
            FULL,
            "merged",
        )

    def _write(self, versions: DataFrame, output_dir: str) -> None:
        page_counts = count_words(versions).select(
            *self._columns, "counts", "word_count", "norm_sq"
        )
        written_pages = store(page_counts, f"{output_dir}/pages")
        terms = _compute_frequencies(written_pages.filter("NOT deleted"))
        if self.journal.history():
            replaced_pages = self.versions_of(written_pages).filter("NOT deleted")
            terms = _sum_frequencies(
                terms.unionByName(
                    _negate_frequencies(_compute_frequencies(replaced_pages))
                )
            )
        terms.write.parquet(f"{output_dir}/terms")

    def _folded_tables(self) -> dict[str, DataFrame]:
        return {**super()._folded_tables(), "terms": self.frequencies()}


def _compute_frequencies(page_counts: DataFrame) -> DataFrame:
    return term_frequencies(explode_cells(page_counts))


def _negate_frequencies(frequencies: DataFrame) -> DataFrame:
    return frequencies.selectExpr("term", "-df AS df", "-occurrences AS occurrences")


def _sum_frequencies(frequencies: DataFrame) -> DataFrame:
    totals = frequencies.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("occurrences").alias("occurrences")
    )
    return totals.filter("df != 0 OR occurrences != 0")
