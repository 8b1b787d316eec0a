"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes the full
output of the previous stage. All but the last return documents. Each result is checkpointed to shared storage as
Parquet, so losing an executor never recomputes an earlier stage. A checkpoint is released once the next is written.

The first stage drops null and blank texts, and the second drops duplicate rows. Null ids sort last, extra columns
are passed through, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.llm import plans
from trialyard.llm.exact_dedup import drop_exact_duplicates
from trialyard.llm.packing import pack_pieces
from trialyard.llm.quality import drop_low_quality
from trialyard.llm.simhash import drop_near_duplicates
from trialyard.llm.substrings import remove_repeated_passages
from trialyard.llm.tables import read_table
from trialyard.storage.scratch import IterationCheckpointer


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, plans.quality_model(spark, sf_dir), plans.QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each group of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_DIFFERING_BITS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, recompute ``n_chars``, and drop documents that lose every word."""
    passthrough = F.struct("*").withField("text", F.lit(False))
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough.alias("row")), plans.PASSAGE_WORDS
    )
    n_chars = F.expr("if(n_removed > 0, length(text), row.n_chars)")
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ``ids`` and assign each a sequence and offset for ``build_sequences``."""
    return pack_pieces(plans.token_pieces(docs), plans.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    df = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "stages")
    for _, stage in STAGES:
        df = checkpointer.store(stage(spark, df, sf_dir))
    return df
