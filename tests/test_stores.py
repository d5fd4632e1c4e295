"""Page and index stores under replayed, out-of-order and interrupted batches."""

import pytest

from pagesift.maintenance.changes import split_by_arrival_time
from pagesift.maintenance.index_store import IndexStore
from pagesift.maintenance.page_store import PageStore
from pagesift.plans.matrix_sql import TFIDF_WEIGHTS
from pagesift.plans.upkeep_sql import CORPUS_UPSERT, INDEX_UPDATE
from pagesift.sources.tables import read_pages, read_table
from tests.comparing import assert_matches_sql
from tests.conditions import stop_at_commit


@pytest.fixture(scope="module")
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "page_changes")


def test_interrupted_merge_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, feed, tmp_path
):
    store = PageStore(spark, str(tmp_path))
    store.create(read_pages(spark, awkward_dir))
    with pytest.raises(InterruptedError), stop_at_commit(store.journal, "2of3"):
        store.merge_in_batches(feed, 3)

    store = PageStore(spark, str(tmp_path))
    store.create(read_pages(spark, awkward_dir))
    store.merge_in_batches(feed, 3)
    assert len(store.journal.history()) == 4
    assert_matches_sql(store.pages(), CORPUS_UPSERT, awkward_dir)
    assert (
        store.rejected().count()
        == feed.count() - feed.filter("change_kind IN ('put', 'delete')").count()
    )


def test_merge_handles_out_of_order_and_replayed_batches_across_compaction(
    spark, awkward_dir, feed, tmp_path
):
    store = IndexStore(spark, str(tmp_path))
    store.create(read_pages(spark, awkward_dir))
    earlier_batch, later_batch = split_by_arrival_time(feed, "change_id", 2).values()
    store.merge(later_batch, "later")
    store.compact()
    store.merge(earlier_batch, "earlier")
    store.merge(feed, "all-again")
    assert len(store.journal.current()) == 3
    assert store.journal.read("pages", store.journal.current()[-1:]).isEmpty()
    assert_matches_sql(
        store.index().weights.select("term", "doc_id", "weight", "norm_sq"),
        INDEX_UPDATE,
        awkward_dir,
    )


def test_interrupted_update_preserves_previous_index(
    spark, awkward_dir, feed, tmp_path
):
    store = IndexStore(spark, str(tmp_path))
    store.create(read_pages(spark, awkward_dir))
    assert "body" not in store.pages().columns
    with pytest.raises(InterruptedError), stop_at_commit(store.journal, "update"):
        store.merge(feed, "update")
    assert_matches_sql(
        store.index().weights.select("term", "doc_id", "weight"),
        TFIDF_WEIGHTS,
        awkward_dir,
    )
