"""Detect benchmark items in documents, including variants with substituted numbers, names and units.

Texts are converted to templates in which those values are typed placeholders. Sliding windows over the
templates are hashed and joined, and the matches are aligned. An occurrence counts only if its substitutions
are consistent: equal values in the item map to equal values, and distinct values stay distinct.
Windows shared by many items, such as a common instruction, do not fan a document out to all of those items.
Only built-in DataFrame functions are used, and documents are not shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    asc,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    initcap,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from pagesift.llm.documents import (
    repartition_if_small,
    deduplicate_texts_by_id,
    sanitize_text,
)
from pagesift.operators.joins import balanced_join
from pagesift.operators.ranks import first_per_group
from pagesift.sources.scratch import materialize

NUMBER, NAME, UNIT = 1, 2, 3
_PRONOUN_SYMBOL = 0

# Number and unit words, matched case-insensitively.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
UNIT_WORDS = """% $ € £ ¥ ° percent cent cents dollar dollars euro euros pound pounds yen mm cm km meter meters metre
    metres centimeter centimeters kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile
    miles mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons ml liter liters litre litres gallon
    gallons cup cups second seconds minute minutes hour hours day days week weeks month months year years mph kph
    degree degrees celsius fahrenheit watt watts volt volts joule joules""".split()
# Pronouns change when names are substituted, so they all map to the same symbol.
PRONOUNS = "he she him her his hers himself herself".split()
# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_STARTERS = """after all an and are as at before but by calculate can compute did do does during each every find for from
    given how if in is it on some suppose that the their then there these they this to was we what when where which
    while who why with you""".split()

# Scripts written without spaces are tokenized per character: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_NAME_WORD_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(SENTENCE_STARTERS)})(?!\p{{L}})){_LETTER_PATTERN}++"
_FULL_NAME_PATTERN = rf"{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}}"
_TOKEN_PATTERN = rf"[a-z]++{_LETTER_PATTERN}*+|{_FULL_NAME_PATTERN}|{_LETTER_PATTERN}++|\p{{L}}|\p{{N}}++(?:[.,]\p{{N}}++){{0,6}}|[%$€£¥°]++"

_ITEM_VARIANT_KEY = ["item", "form", "item_tokens"]

# The Bloom filter applied before the join has at most 2^22 rows of two longs, regardless of benchmark size.
_BLOOM_WORD_EXPR = "shiftrightunsigned(pattern, 42)"
_BLOOM_MASK_EXPR = (
    "shiftleft(1L, int(pattern & 63)) | shiftleft(1L, int(shiftright(pattern, 6) & 63))"
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a document contains a benchmark item."""

    window: int = 8
    """Window size in tokens. A shorter item forms a single window."""
    min_template_tokens: int = 5
    """Items with fewer tokens must match verbatim."""
    min_quoted_tokens: int = 3
    """Items with fewer tokens occur in any text by chance, so they must match the entire document."""
    min_fixed_tokens: int = 3
    """Windows with fewer non-placeholder tokens must match verbatim."""
    min_consistency: float = 0.8
    """Minimum ratio of distinct slot values to distinct substitutions; 1 for a one-to-one mapping."""
    min_coverage: float = 0.6
    """Minimum fraction of an item's tokens that a consistent occurrence must cover."""
    min_verbatim_tokens: int = 13
    """A consistent occurrence with this many verbatim tokens counts regardless of `min_coverage`."""
    max_sharing_items: int = 8
    """A passage shared by more items is reported only for the shortest, unless more of another item also matches."""


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `(doc_id, contaminated, n_items, item_id, coverage, reparameterised)` for every document.

    The last three columns describe the item with the highest coverage (ties go to the lowest id) and are null
    for clean documents. Nulls and duplicates are handled as in `find_contamination`.
    """
    best_match = F.min(
        struct(
            (-col("coverage")).alias("order"), "item_id", "coverage", "reparameterised"
        )
    )
    contaminated_df = (
        find_contamination(docs, benchmark, rules)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), best_match.alias("best"))
    )
    doc_ids = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(contaminated_df, "doc_id", "left").selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "best.coverage",
        "best.reparameterised",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `(doc_id, item_id, coverage, reparameterised)` for each benchmark `(item_id, text)` found in a document.

    Matching ignores case, punctuation and whitespace. Null and empty texts never match, and the result is empty
    if either input is empty. Documents with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. Duplicate items count once. Texts are never truncated, and other columns are ignored.
    """
    item_windows = materialize(_build_item_windows(benchmark, rules))
    widths = [
        row[0] for row in item_windows.select(size("item_values")).distinct().collect()
    ] or [rules.window]
    bloom_filter = item_windows.groupBy(expr(f"{_BLOOM_WORD_EXPR} AS word")).agg(
        expr(f"bit_or({_BLOOM_MASK_EXPR}) AS bits")
    )

    doc_positions = (
        with_template(repartition_if_small(deduplicate_texts_by_id(docs)))
        .withColumn("width", explode(lit(widths)))
        .select(
            "doc_id",
            "tokens",
            "template",
            "width",
            posexplode_outer("template").alias("position", "symbol"),
        )
    )
    may_match = expr(
        f"word = {_BLOOM_WORD_EXPR} AND (({_BLOOM_MASK_EXPR}) & ~bits) = 0"
    )
    bloom_hits = _with_window_symbols(doc_positions).join(
        broadcast(bloom_filter), may_match, "left_semi"
    )
    eligible_windows = bloom_hits.filter(
        (col("width") >= rules.min_quoted_tokens) | (col("width") == size("tokens"))
    )
    probes = materialize(
        _with_match_key(eligible_windows, rules).select(
            "doc_id", "position", "key", "values"
        )
    )

    candidate_pairs = balanced_join(
        probes.select("doc_id", "key"), _select_seed_keys(item_windows, rules), "key"
    )
    candidate_windows = balanced_join(
        candidate_pairs.select("doc_id", "item").distinct(),
        item_windows,
        "item",
        costly=True,
    )
    return _select_contaminated_matches(
        _occurrences(
            _aggregate_alignments(
                probes.hint("merge").join(candidate_windows, ["doc_id", "key"])
            )
        ),
        rules,
    )


def with_template(texts: DataFrame) -> DataFrame:
    """Tokenize `text` into `tokens` and add its `template`: NUMBER, NAME or UNIT for slots, else the token hash."""

    def is_in_word_list(token_hash: Column, words: list[str]) -> Column:
        return token_hash.isin([expr(f"xxhash64('{word}')") for word in words])

    def to_symbol(token: Column, token_hash: Column) -> Column:
        known_word_symbol = (
            when(is_in_word_list(token_hash, SENTENCE_STARTERS), token_hash)
            .when(is_in_word_list(token_hash, PRONOUNS), _PRONOUN_SYMBOL)
            .when(is_in_word_list(token_hash, NUMBER_WORDS), NUMBER)
            .otherwise(UNIT)
        )
        return (
            when(
                is_in_word_list(
                    token_hash, SENTENCE_STARTERS + PRONOUNS + NUMBER_WORDS + UNIT_WORDS
                ),
                known_word_symbol,
            )
            .when(token.between("a", "{"), token_hash)
            .when(token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
            .when(token.rlike(r"^\p{N}"), NUMBER)
            .otherwise(token_hash)
        )

    token_hashes = transform("tokens", lambda token: xxhash64(lower(token)))
    tokenized_df = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    return tokenized_df.withColumn(
        "template", zip_with("tokens", token_hashes, to_symbol)
    )


def _with_window_symbols(positions: DataFrame) -> DataFrame:
    """Add the `symbols` of the `width`-token window starting at `position`, and their hash as `pattern`."""
    symbols = F.slice("template", col("position") + 1, col("width"))
    return positions.withColumn("symbols", symbols).withColumn(
        "pattern", xxhash64("symbols")
    )


def _with_match_key(windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Add each window's `values` and join `key`: the pattern, or a hash of the values if the pattern is too generic."""
    num_fixed_tokens = size(reduce(array_remove, (NUMBER, NAME, UNIT), col("symbols")))
    verbatim_hash = xxhash64(lower(array_join("values", "|")))
    is_template = (num_fixed_tokens >= rules.min_fixed_tokens) & (
        col("width") >= rules.min_template_tokens
    )
    key = when(is_template, col("pattern")).otherwise(verbatim_hash)
    return windows.withColumn(
        "values", F.slice("tokens", col("position") + 1, col("width"))
    ).withColumn("key", key)


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build windows for several case and punctuation variants of each item, since both affect name detection."""
    text = sanitize_text()
    variants = array(
        text,
        lower(text),
        upper(text),
        initcap(text),
        regexp_replace(text, r"[\p{P}\s]+", " "),
    )
    items = benchmark.select("item_id", explode(variants).alias("text")).distinct()
    item_positions = (
        with_template(items)
        .filter(size("tokens") > 0)
        .withColumn("width", least(size("tokens"), lit(rules.window)))
        .withColumn(
            "position", explode(sequence(lit(0), size("tokens") - col("width")))
        )
    )
    return _with_match_key(_with_window_symbols(item_positions), rules).selectExpr(
        "key",
        "pattern",
        "item_id",
        "xxhash64(item_id) AS item",
        "xxhash64(text) AS form",
        "size(tokens) AS item_tokens",
        "position AS item_position",
        "values AS item_values",
        "symbols",
    )


def _select_seed_keys(windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return the `(key, item)` pairs used to look up candidate items for a document.

    An item's hot keys (windows shared by many items) are dropped if together they cover too little to count as
    contamination, since any match must then include another window. Otherwise, items with the same shared passage
    are grouped, and one representative per group keeps those keys.
    """
    item_counts = windows.groupBy("key").agg(count_distinct("item").alias("sharers"))
    hot_keys = materialize(
        item_counts.filter(col("sharers") > rules.max_sharing_items).select("key")
    )
    window_content = struct(
        "item_position", "key", lower(array_join("item_values", "|")).alias("words")
    )
    token_positions = sequence(
        "item_position", col("item_position") + size("item_values") - 1
    )
    passages = (
        balanced_join(windows, hot_keys, "key")
        .groupBy("item_id", *_ITEM_VARIANT_KEY)
        .agg(
            sort_array(collect_list(window_content)).alias("shared"),
            size(_array_union_agg(token_positions)).alias("covered"),
        )
        .filter(
            f"covered >= {rules.min_verbatim_tokens} OR covered / item_tokens >= {rules.min_coverage}"
        )
        .withColumn("passage", xxhash64("shared.key", "shared.words", "covered"))
    )
    representatives = first_per_group(
        passages, ["passage"], [asc("item_tokens"), asc("item_id"), asc("form")]
    )
    rare_keys = balanced_join(windows, hot_keys, "key", "left_anti").select(
        "key", "item"
    )
    return rare_keys.union(
        representatives.select(explode("shared.key"), "item")
    ).distinct()


def _array_union_agg(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matches by document, item variant and offset (`shift`). Set sizes are bounded by the item length."""
    group_cols = ["doc_id", "item_id", "form", "item_tokens"]
    aligned_tokens = matches.selectExpr(
        *group_cols,
        "position",
        "item_position",
        "posexplode(arrays_zip(symbols, item_values, values)) AS (step, token)",
    ).selectExpr(
        *group_cols,
        "position - item_position AS shift",
        "item_position + step AS place",
        f"token.symbols BETWEEN {NUMBER} AND {UNIT} AS slot",
        "lower(token.item_values) AS original",
        "lower(token.values) AS found",
    )
    return aligned_tokens.groupBy(*group_cols, "shift").agg(
        expr("collect_set(place) AS covered"),
        expr("collect_set(if(original = found, place, NULL)) AS verbatim"),
        expr("collect_set(if(slot, struct(original, found), NULL)) AS bindings"),
    )


def _occurrences(alignments: DataFrame) -> DataFrame:
    """Merge alignments separated only by an edit into occurrences, and add one spanning the whole document."""
    shift_window = Window.partitionBy("doc_id", "item_id", "form").orderBy("shift")
    starts_new_occurrence = 2 * (col("shift") - lag("shift").over(shift_window)) > col(
        "item_tokens"
    )
    numbered_df = alignments.withColumn("apart", starts_new_occurrence).withColumn(
        "own", count_if("apart").over(shift_window)
    )
    exploded_df = numbered_df.withColumn("occurrence", explode(array("own", lit(-1))))
    return exploded_df.groupBy(
        "doc_id", "item_id", "form", "item_tokens", "occurrence"
    ).agg(
        size(_array_union_agg("covered")).alias("covered"),
        size(_array_union_agg("verbatim")).alias("verbatim"),
        _array_union_agg("bindings").alias("bindings"),
    )


def _select_contaminated_matches(
    occurrences: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Apply `rules` to each item's highest-coverage variant, so a partial match cannot mask an inconsistency."""
    num_distinct_values = least(
        *(size(array_distinct(f"bindings.{side}")) for side in ("original", "found"))
    )
    coverage = col("covered") / col("item_tokens")
    meets_threshold = (coverage >= rules.min_coverage) | (
        col("verbatim") >= rules.min_verbatim_tokens
    )
    match_stats = struct(
        coverage.alias("coverage"),
        (col("verbatim") == col("covered")).alias("unchanged"),
    )
    best_match = F.max(
        when(
            meets_threshold
            & (num_distinct_values >= rules.min_consistency * size("bindings")),
            match_stats,
        )
    )
    return (
        occurrences.groupBy("doc_id", "item_id", "form")
        .agg(
            struct(F.max(coverage).alias("reach"), best_match.alias("leak")).alias(
                "judged"
            )
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max("judged")["leak"].alias("leak"))
        .filter("leak IS NOT NULL")
        .selectExpr(
            "doc_id",
            "item_id",
            "leak.coverage",
            "NOT leak.unchanged AS reparameterised",
        )
    )
