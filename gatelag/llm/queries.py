"""Queries that run the corpus operators on a directory of tables and summarize the results as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm import chat, mixing
from gatelag.llm.anchor_parsers import BASE_PII_TYPES
from gatelag.llm.decontamination import find_contamination
from gatelag.llm.exact_duplicates import find_exact_duplicates
from gatelag.llm.language import identify_languages, fit_language_profiles
from gatelag.llm.near_duplicates import find_near_duplicates
from gatelag.llm.personal_data import find_personal_data
from gatelag.llm.quality import score_quality
from gatelag.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, per co-trained view and combined, and whether it is kept."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels).select(
        "doc_id", "score", "kept", "content_score", "metadata_score"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the ids. Null ids are in neither split."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest for the base types, and all spans as ``kind:start:end``."""

    def filter_spans(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_type_names = [pii_type.name for pii_type in BASE_PII_TYPES]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_type_names
        ],
        F.sha2(format_spans(filter_spans(*base_type_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse each transcript back, and hash its turns and the text selected by the loss mask."""
    parsed = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among all documents with the same whitespace-normalized text."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count, using 3-word shingles and Jaccard threshold 0.9."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return groups.select(
        "doc_id", "n_shingles", F.col("keep_id").alias("component_id"), "n_links"
    )


def plan_standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a data mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sources in sorted order."""
    sizes = mixing.compute_document_sizes(documents)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words the standard mix samples from each document, along with its source's size and target."""
    sampled_counts = mixing.count_sampled_words(
        plan_standard_mix(read_table(spark, data_dir, "documents"))
    )
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
