"""Queries that run each operator over a full table. `data_dir` holds one Parquet file or directory per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from pagesift.llm.decontamination import flag_contaminated
from pagesift.llm.fill_in_middle import apply_fim, restore_text
from pagesift.llm.html_extraction import extract_main_text
from pagesift.llm.licenses import NOTICE, distinct_labels, scan_licenses
from pagesift.llm.packing import pack_documents
from pagesift.llm.quality import fit_quality, score_quality
from pagesift.llm.simhash import find_near_duplicate_components
from pagesift.llm.substring_dedup import remove_duplicate_passages
from pagesift.llm.suffix_dedup import remove_repeated_substrings
from pagesift.llm.token_counts import count_tokens
from pagesift.llm.toxicity import fit_toxicity, score_toxicity
from pagesift.llm.vector_search import quantize, top_k

TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# The most common licence notices. `license_report` reports their counts and positions separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate that is true when `doc_id` is in the 20% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load `(doc_id, label)` from one column of `labels`, excluding held-out documents."""
    return (
        read(spark, data_dir, "labels")
        .select("doc_id", col(column).alias("label"))
        .filter(~held_out())
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with its length and the number of boilerplate blocks removed."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", length, "repeated_blocks", "furniture_blocks"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by quantized inner product for each `vec_id` divisible by 50, excluding itself."""
    vectors = quantize(read(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a `benchmark` item, verbatim or with changed values, and identify the item."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 512 tokens."""
    return count_tokens(read(spark, data_dir, "documents")).withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by repeated 200-byte substrings, and hash the remainder."""
    return remove_repeated_substrings(
        read(spark, data_dir, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    components = find_near_duplicate_components(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the first occurrence, and report how much was removed."""
    cleaned = remove_duplicate_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("has_duplicates", col("removed_words") > 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `labels.quality` and predict the probability that each document is high quality."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality(docs, load_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `labels.toxic` and predict the probability that each document is toxic."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with hashes of the output and restored text."""
    restored = restore_text(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return (
        apply_fim(read(spark, data_dir, "documents"))
        .withColumns(digests)
        .drop("output")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, restrictiveness score and positions of the most common notices."""
    base_notices = F.filter(
        "findings",
        lambda finding: (finding["kind"] == NOTICE)
        & finding["wording"].isin(*BASE_PHRASES),
    )
    scanned = scan_licenses(read(spark, data_dir, "documents")).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
