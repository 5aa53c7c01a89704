"""Jobs that run each corpus operator on a full table with its production settings.

The input folder contains `documents.parquet`, plus `pages.parquet` or `benchmark.parquet` for the
jobs that need them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from leadmart.functions.text import escape_glob
from leadmart.llm.decontamination import find_leaks
from leadmart.llm.licenses import scan_licenses
from leadmart.llm.line_dedup import line_report
from leadmart.llm.lm_scoring import score_documents
from leadmart.llm.mixing import ANY, Recipe, mix_sources
from leadmart.llm.pii import RECOGNIZERS, detect_pii
from leadmart.llm.quality import quality_report
from leadmart.llm.simhash import near_duplicate_groups
from leadmart.llm.substring_dedup import repeat_report
from leadmart.llm.warc import write_archive
from leadmart.operators.lineage import scratch_folder

# Sources in each curated domain. All other sources are treated as web text.
DOMAIN_SOURCES = {
    "books": ["src10", "src11", "src12", "src13"],
    "forums": ["src14", "src15", "src16", "src17"],
    "science": ["src18", "src19"],
}

# The token budget equals the corpus size, with curated text and lower-resource languages
# upweighted. Sources within a language are weighted equally so that large ones do not dominate.
TRAINING_RECIPE = Recipe(
    weights={
        ("web",): 40,
        ("books",): 25,
        ("science",): 20,
        ("forums",): 15,
        (ANY, "en"): 50,
        (ANY, "de"): 17,
        (ANY, "fr"): 17,
        (ANY, "es"): 16,
    },
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def source_domain() -> Column:
    """Return an expression that maps a document's source to its domain."""
    domain = lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = when(col("source").isin(sources), name).otherwise(domain)
    return domain


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training mixture, with one row for each time a document is sampled."""
    sampled_df = mix_sources(
        read_table(spark, folder, "documents"), TRAINING_RECIPE, source_domain()
    )
    return sampled_df.select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "shuffle_key",
        "n_tokens",
        "tokens_taken",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read them back through the index, and return each record's metadata."""
    pages_df = read_table(spark, folder, "pages")
    captures_df = write_archive(pages_df, scratch_folder(spark)).fetch_pages(pages_df)
    return captures_df.select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and match evidence."""
    docs_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs_df, benchmark_df).drop("text_hash")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, folder, "documents"), is_held_out).drop(
        "text_hash"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the always-reported kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.always_reported
    ]
    pii_df = read_table(spark, folder, "documents").select(
        "doc_id", detect_pii().alias("found")
    )
    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains of each document after removing lines found in ten or more documents."""
    return line_report(
        read_table(spark, folder, "documents"), min_documents=10, keep_first=False
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains per document after removing all copies of repeated 200-byte spans."""
    return repeat_report(
        read_table(spark, folder, "documents"), min_bytes=200, keep_first=False
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("text_hash")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the training quality filter."""
    return quality_report(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lang",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )
