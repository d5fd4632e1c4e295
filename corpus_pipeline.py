"""Pipeline from raw documents to packed training sequences, built on the `pagesift.llm` operators.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables. All
stages except the last preserve the input columns. They drop rows with a null `doc_id` and deduplicate on
`doc_id`, keeping the greatest row. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from pagesift.llm.decontamination import find_contamination
from pagesift.llm.documents import deduplicate_by_key
from pagesift.llm.packing import pack_documents
from pagesift.llm.quality import fit_quality, score_quality
from pagesift.llm.queries import QUALITY_THRESHOLD, read, load_training_labels
from pagesift.llm.simhash import find_near_duplicate_components
from pagesift.llm.substring_dedup import remove_duplicate_passages
from pagesift.operators.joins import prepare_lookup_side
from pagesift.sources.scratch import release, scratch_step


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    docs = deduplicate_by_key(docs)
    scores = score_quality(
        docs, fit_quality(docs, load_training_labels(spark, sf_dir, "quality"))
    )
    return _exclude_docs(docs, scores.filter(col("score") < QUALITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of SimHash near-duplicates."""
    components = find_near_duplicate_components(docs, shingle_words=3, max_distance=3)
    return _exclude_docs(
        deduplicate_by_key(docs), components.filter("doc_id != component_id")
    )


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later copies of paragraphs and passages, update `n_chars`, and drop documents that become empty."""
    deduped = remove_duplicate_passages(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    is_modified = col("removed_words") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped.filter(~is_modified | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return _exclude_docs(
        deduplicate_by_key(docs),
        find_contamination(docs, read(spark, sf_dir, "benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per document segment with its token ids."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is materialized, then released once the next stage finishes."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_step(spark) as persist:
            previous_docs, docs = docs, persist(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = prepare_lookup_side(
        excluded_docs.select(col("doc_id").alias("dropped_id"))
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["dropped_id"], "left_anti"
    )
