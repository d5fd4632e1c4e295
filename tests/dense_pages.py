"""Dense TF-IDF matrix of a small page dataset, for brute-force reference checks."""

from typing import NamedTuple

import numpy as np

from pagesift.plans.matrix_sql import TFIDF_WEIGHTS
from tests.comparing import fetch_sql_rows


class DenseTfidfMatrix(NamedTuple):
    """Raw (`weights`) and L2-normalized (`unit`) vectors of pages with a positive weight, plus ID and term indices."""

    weights: np.ndarray
    unit: np.ndarray
    row: dict[int, int]
    column: dict[str, int]


def build_dense_tfidf_matrix(data_dir: str) -> DenseTfidfMatrix:
    """Compute the TF-IDF matrix of the `web_pages` table in `data_dir` using DuckDB."""
    entries = [
        entry for entry in fetch_sql_rows(TFIDF_WEIGHTS, data_dir) if entry[2] > 0
    ]
    term_index = {
        term: i for i, term in enumerate(sorted({entry[0] for entry in entries}))
    }
    doc_index = {
        doc_id: i for i, doc_id in enumerate(sorted({entry[1] for entry in entries}))
    }
    weights = np.zeros((len(doc_index), len(term_index)))
    for term, doc_id, weight in entries:
        weights[doc_index[doc_id], term_index[term]] = weight
    return DenseTfidfMatrix(
        weights,
        weights / np.linalg.norm(weights, axis=1, keepdims=True),
        doc_index,
        term_index,
    )
