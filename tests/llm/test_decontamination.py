"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import random

from pagesift.llm import queries
from pagesift.llm.decontamination import find_contamination, flag_contaminated
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    deduplicate_texts_by_id,
    prose,
    table,
    with_conflicting_columns,
)
from tests.scans import get_executed_plan_nodes, stored_frames

QUESTION_TEMPLATE = "{} carries {} {} of flour to {}. If {} hands back {} {}, how much flour does {} still have in {} cart?"
ITEM = QUESTION_TEMPLATE.format(
    "Alice", 12, "kg", "Bob", "Bob", 5, "kg", "Alice", "her"
)
LONG_ITEM = prose(1, 80)
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (3, "Name the largest moon of Saturn."),
    (4, "2 + 3 * 4 - 5 = 9"),
]
EDGE_CASE_ITEMS = [(5, None), (6, ""), (7, "too short"), (None, prose(2, 20))]

# Each case pairs a text with its expected (item_id, reparameterised) match, or None if the text is clean.
CASES = [
    (f"{prose(3, 30)} {ITEM} {prose(4, 30)}", (1, False)),
    (ITEM.lower().replace(" ", " \n").replace(",", ""), (1, False)),
    (ITEM.upper(), (1, False)),
    (
        QUESTION_TEMPLATE.format(
            "Ivan Orlov",
            "1,250.5",
            "tons",
            "Zoë",
            "Zoë",
            "ten",
            "tons",
            "Ivan Orlov",
            "his",
        ),
        (1, True),
    ),
    (
        QUESTION_TEMPLATE.format(
            "Ivan", 7, "kg", "Zoe", "Omar", 7, "miles", "Lena", "his"
        ),
        None,
    ),
    (
        "Alice carries 12 kg of sugar to Bob, and they bake a cake together on the next day.",
        None,
    ),
    (" ".join(LONG_ITEM.split()[20:35]), (2, False)),
    (" ".join(LONG_ITEM.split()[20:30]), None),
    ("Quiz: name the largest moon of saturn!", (3, False)),
    ("so 2 + 3 * 4 - 5 = 9 holds", (4, False)),
    ("too short 1 2 3 4 5 6 7 8 9 10", None),
    (prose(2, 20), (None, False)),
]


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id bigint, text string"))


def test_flags_only_contaminated_documents(spark, split_everything):
    rows = [*enumerate(text for text, _ in CASES), *make_edge_case_rows(100)]
    flagged = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, ITEMS + EDGE_CASE_ITEMS)
    )
    expected = [
        (doc_id, leak is not None, *(leak or (None, None)))
        for doc_id, (_, leak) in enumerate(CASES)
    ]
    expected += [
        (doc_id, False, None, None)
        for doc_id in deduplicate_texts_by_id(make_edge_case_rows(100))
    ]
    assert (
        collect_sorted_rows(
            flagged, "doc_id", "contaminated", "item_id", "reparameterised"
        )
        == expected
    )


def test_handles_short_items_cjk_text_and_slot_consistency_across_insertions(spark):
    chinese_item = "小明有五个苹果，他给了小红两个苹果，请问小明现在还剩下几个苹果？"
    template = "{} walked to the old market and bought fresh bread. {}Then {} went back home along the quiet river path."
    items = [
        (1, chinese_item),
        (2, "Define photosynthesis in plants"),
        (3, "Yes."),
        (4, template.format("Tom", "", "Tom")),
    ]
    cases = {
        f"练习题：{chinese_item}答案见下页": 1,
        "小明有五个苹果。": None,
        "Task: define photosynthesis in plants, briefly.": 2,
        "Discuss photosynthesis in plants": None,
        "yes": 3,
        "yes it is": None,
        template.format("Ann", "", "Zed"): None,
        template.format("Ann", "indeed ", "Zed"): None,
        template.format("Ann", "indeed ", "Ann"): 4,
        template.format("Ann", prose(1, 40) + " ", "Ann"): 4,
        " ".join(template.format(name, "", name) for name in ("Ann", "Zed")): 4,
    }
    flagged = flag_contaminated(
        documents(spark, list(enumerate(cases))), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(flagged, "doc_id", "item_id") == list(
        enumerate(cases.values())
    )


def reference_coverage(text, item):
    """Return a leaked item's coverage, else None. Assumes at most one occurrence and treats only numbers as slots."""
    text_tokens = text.split()
    item_tokens = item.split()
    aligned_positions = {
        (item_pos + offset, text_pos + offset)
        for item_pos in range(len(item_tokens) - 7)
        for text_pos in range(len(text_tokens) - 7)
        if all(
            a == b or (a + b).isdigit()
            for a, b in zip(
                item_tokens[item_pos : item_pos + 8],
                text_tokens[text_pos : text_pos + 8],
            )
        )
        for offset in range(8)
    }
    coverage = len({item_pos for item_pos, _ in aligned_positions}) / len(item_tokens)
    verbatim_positions = {
        item_pos
        for item_pos, text_pos in aligned_positions
        if item_tokens[item_pos] == text_tokens[text_pos]
    }
    bindings = {
        (item_tokens[item_pos], text_tokens[text_pos])
        for item_pos, text_pos in aligned_positions
        if item_tokens[item_pos].isdigit()
    }
    is_consistent = all(
        len(set(values)) >= 0.8 * len(bindings) for values in zip(*bindings)
    )
    return (
        coverage
        if is_consistent and (coverage >= 0.6 or len(verbatim_positions) >= 13)
        else None
    )


def test_matches_brute_force_without_join_explosion_on_shared_instruction(spark):
    rng, instruction = random.Random(2), prose(0, 11)

    def make_question(seed, numbers):
        words = prose(seed, 30).split()
        words[3::6] = map(str, numbers)
        return words

    def make_perturbed_question(seed):
        words = make_question(
            seed, rng.choice([(1, 2, 1, 3, 2), (7, 8, 7, 9, 8), (5, 5, 6, 7, 8)])
        )
        words.insert(rng.randrange(30), rng.choice(["", "inserted"]))
        return " ".join(words[: rng.choice([1, 2, 10, 20, 31])])

    items = [
        (seed, f"{instruction} {' '.join(make_question(seed, (1, 2, 1, 3, 2)))}")
        for seed in range(1, 201)
    ]
    texts = [
        (
            seed,
            f"{instruction} {make_perturbed_question(seed) if seed <= 40 else 'unrelated'}",
        )
        for seed in range(1, 201)
    ]
    with stored_frames() as stored_dfs:
        leaks = find_contamination(
            documents(spark, texts), make_benchmark_df(spark, items)
        )
    coverages = [
        (doc_id, item_id, reference_coverage(text, item))
        for doc_id, text in texts[:41]
        for item_id, item in items[:41]
    ]
    expected = [row for row in coverages if row[2]]
    assert (
        collect_sorted_rows(leaks, "doc_id", "item_id", "coverage") == expected
        and 10 < len(expected) < 40
    )

    # Joining on all windows would produce at least four rows per (item, text) pair.
    join_nodes = (
        node
        for df in (stored_dfs[-1], leaks)
        for node in get_executed_plan_nodes(df)
        if "Join" in node.nodeName()
    )
    assert (
        max(node.metrics().apply("numOutputRows").value() for node in join_nodes)
        < len(items) * len(texts) / 2
    )
    assert not any(
        "Python" in get_physical_plan(df) or "Arrow" in get_physical_plan(df)
        for df in [*stored_dfs, leaks]
    )


def test_sample_data_is_consistent_with_substring_search(spark, small_dir):
    items = [row.text for row in queries.read(spark, small_dir, "benchmark").collect()]
    docs = queries.read(spark, small_dir, "documents").collect()
    full_match_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    partial_match_ids = {
        row.doc_id
        for row in docs
        if any(item[:40] in row.text or item[-40:] in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.contaminated_documents(spark, small_dir)
        .filter("contaminated")
        .collect()
    }
    assert full_match_ids and full_match_ids <= flagged_ids <= partial_match_ids


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    result = flag_contaminated(
        documents(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result, "doc_id", "contaminated") == [(1, False)]
