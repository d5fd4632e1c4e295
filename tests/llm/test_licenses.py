"""Test license scanning against word-by-word matching, and SPDX expressions against a recursive evaluator."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagesift.llm import license_catalog as catalog
from pagesift.llm import queries, queries_sql
from pagesift.llm.license_catalog import LICENSES, License
from pagesift.llm.license_expressions import evaluate_postfix, to_postfix
from pagesift.llm.licenses import scan_licenses
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose

SPDX_TAG = "SPDX-License-Identifier:"
SCORES = {
    "MIT": catalog.PERMISSIVE,
    "CC0-1.0": catalog.PUBLIC_DOMAIN,
    "GPL-2.0+": catalog.COPYLEFT,
    "AGPL-3.0-or-later": catalog.NETWORK_COPYLEFT,
    "CC-BY-4.0": catalog.ATTRIBUTION,
    "CC-BY-NC-SA-4.0": catalog.LIMITED_USE,
    "LicenseRef-own": catalog.UNKNOWN,
    "GPL-2.0-only WITH Classpath-exception-2.0": catalog.WEAK_COPYLEFT,
    "GPL-3.0 with unheard-of-exception": catalog.COPYLEFT,
    "BUSL-1.1 WITH LLVM-exception": catalog.LIMITED_USE,
}
OPERATORS = st.sampled_from(["AND", "or"])
EXPRESSION_TREES = st.recursive(
    st.sampled_from(list(SCORES)),
    lambda operands: st.tuples(operands, OPERATORS, operands),
)


def written(tree, parent_operator=None):
    """Format an expression tree, adding parentheses only where precedence requires them."""
    if isinstance(tree, str):
        return tree
    text = f"{written(tree[0], tree[1])} {tree[1]} {written(tree[2], tree[1])}"
    return f"({text})" if (tree[1], parent_operator) == ("or", "AND") else text


def reference_expression_score(tree):
    if isinstance(tree, str):
        return SCORES[tree]
    return {"AND": max, "or": min}[tree[1]](
        reference_expression_score(tree[0]), reference_expression_score(tree[2])
    )


def reference_license_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [
        (phrase.split(), label)
        for label, entry in LICENSES.items()
        for phrase in entry.phrases
    ]
    matches = [
        (start, " ".join(phrase), [label])
        for phrase, label in phrases
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    return len(words), sorted(matches)


@given(
    EXPRESSION_TREES,
    st.sampled_from(
        [
            "",
            " */",
            "-->",
            ". More prose",
            " prose",
            "\nAND GPL-3.0",
            ") AND GPL-3.0",
            '",',
        ]
    ),
)
def test_parser_respects_precedence_and_stops_at_trailing_text(tree, trailing_text):
    postfix, end = to_postfix(written(tree) + trailing_text)
    assert end == len(written(tree)) and evaluate_postfix(
        postfix, LICENSES
    ).score == reference_expression_score(tree)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "\nMIT",
        "MIT OR",
        "AND MIT",
        "(MIT",
        "()",
        "(MIT ISC)",
        "(MIT OR ISC) WITH x",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate_postfix(to_postfix(text)[0], LICENSES)


def test_parses_deeply_nested_parentheses():
    postfix, _ = to_postfix("(ISC AND " * 50_000 + "MPL-2.0" + ")" * 50_000)
    assert evaluate_postfix(postfix, LICENSES) == (
        {"isc", "mpl"},
        catalog.WEAK_COPYLEFT,
    )


def test_finds_all_phrase_matches_within_document_boundaries(spark):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "License",
        "cc",
        "BY",
        "nc",
        "GNU General",
        "public license",
        "submit",
        "licenses",
        "Émit",
        "2",
    ]
    separators = [" ", " ", "-", "\n", " ** ", "_", "\0", " ", ""]
    random_texts = (
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(size))
        for size in range(300)
    )
    texts = [
        *random_texts,
        "mit",
        "license",
        "cc by cc by",
        "Tous droits réservés",
        prose(3, 200_000) + " mit license" * 3,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(1_000)]
    actual = [
        (
            row.doc_id,
            (
                row.n_words,
                [
                    (finding.word, finding.wording, finding.labels)
                    for finding in row.findings
                ],
            ),
        )
        for row in scan_licenses(documents(spark, rows).coalesce(1)).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, reference_license_matches(text)) for doc_id, text in rows), key=repr
    )
    assert sum(len(matches) for _, (_, matches) in actual) > 500


def test_spdx_tags_override_notices_and_licenses_override_all_rights_reserved(spark):
    # Synthetic license notices and file headers.
    cases = {
        "Nothing to declare.": ([], 0.0),
        "All rights reserved.": (["all-rights-reserved"], catalog.PROPRIETARY),
        "All rights reserved. Under the BSD license.": (
            ["all-rights-reserved", "bsd"],
            catalog.PERMISSIVE,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], catalog.LIMITED_USE),
        f"/* é {SPDX_TAG} (GPL-2.0 OR MIT) */\nSee GNU General Public\n * License.": (
            ["gpl", "mit"],
            catalog.PERMISSIVE,
        ),
        f"# {SPDX_TAG} MIT\n# {SPDX_TAG.lower()}MPL-2.0 and Zlib": (
            ["mit", "mpl", "zlib"],
            catalog.WEAK_COPYLEFT,
        ),
        f"{SPDX_TAG} MIT AND": (["unknown"], catalog.UNKNOWN),
        f"MIT, with an {SPDX_TAG[:-1]} in every file": ([], 0.0),
        SPDX_TAG: (["unknown"], catalog.UNKNOWN),
        "MIT": ([], 0.0),
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(cases))).coalesce(1))
    assert [
        row[1:] for row in collect_sorted_rows(scanned_df, "doc_id", "labels", "score")
    ] == list(cases.values())
    tag, notice = scanned_df.filter("doc_id = 4").first().findings
    assert (tag.word, tag.kind, tag.wording, notice.word) == (
        1,
        "tag",
        "(GPL-2.0 OR MIT)",
        10,
    )


def test_supports_custom_catalog(spark):
    custom_catalog = {"house": License(0.3, ("House-Rules, v2",))}
    scanned_df = scan_licenses(
        documents(
            spark, [(1, "house rules V2; MIT License"), (2, f"{SPDX_TAG} House-2.0")]
        ),
        custom_catalog,
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "labels", "score") == [
        (1, ["house"], 0.3),
        (2, ["house"], 0.3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert (
        collect_sorted_rows(scan_licenses(documents(spark, rows)))
        == [(1, 0, [], [], 0.0)][: len(rows)]
    )


def test_sample_report_matches_reference_sql_without_shuffle(spark, small_dir):
    report_df = queries.license_report(spark, small_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    assert_matches_sql(
        report_df.drop("labels", "score"), queries_sql.BASE_NOTICES_SQL, small_dir
    )
    for base_labels, labels, score in collect_sorted_rows(
        report_df.filter("n_base > 0"), "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= set(labels.split(",")) and 0 < score <= 1
