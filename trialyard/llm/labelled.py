"""Fold assignment and sampling of labelled training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialyard.llm.tasks import select_ids_and_texts
from trialyard.storage.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the full ``text`` and the ``label`` (0 to 1) of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are skipped. Documents are sampled by a hash of
    the id, so the sample is deterministic. Duplicate texts are merged into one example with their mean label.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = materialize(
        _sample_by_hash(doc_labels, "doc_id", max_examples), "drawn"
    )
    texts = (
        select_ids_and_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )
    examples = materialize(texts, "examples")
    # The sample can only exceed the limit when an id maps to multiple texts.
    return (
        examples
        if examples.count() <= max_examples
        else materialize(_sample_by_hash(examples, "text", max_examples), "drawn")
    )


def _sample_by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest key hashes, dropping rows very unlikely to qualify before the shuffle."""
    fraction = (2 * n + 100) / max(df.count(), 1)
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return df.filter(normalized_hash <= fraction).orderBy(normalized_hash, key).limit(n)
