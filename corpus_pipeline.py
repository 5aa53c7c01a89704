"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one. All but the last preserve the input schema;
the last returns one row for each time a document is sampled.
"""

from pyspark.sql import DataFrame, SparkSession

from leadmart.llm.decontamination import drop_contaminated
from leadmart.llm.jobs import TRAINING_RECIPE, read_table, source_domain
from leadmart.llm.line_dedup import drop_repeated_lines
from leadmart.llm.mixing import mix_sources
from leadmart.llm.quality import drop_low_quality
from leadmart.llm.simhash import drop_near_duplicates
from leadmart.operators.lineage import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or a perplexity outlier."""
    return drop_low_quality(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line that appears in ten or more documents.

    This leaves one intact copy of a heavily duplicated document. Documents with no words left are
    dropped, as are null and blank texts. Duplicate rows count as one document and are handled
    identically.
    """
    return drop_repeated_lines(docs, min_documents=10, keep_first=True, drop_blank=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    Texts without words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item from `sf_dir`; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture.

    A null language or source is treated as `unknown`. Texts without words are dropped.
    """
    return mix_sources(docs, TRAINING_RECIPE, source_domain())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory.

    Extra columns pass through every stage, and an empty table produces an empty mixture.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
