"""Predefined pipelines that run the corpus operators on a directory of tables with production parameters.

Each plan takes ``(spark, data_dir)`` and returns results for every row, with digests in place of long outputs. Where
the result can be expressed in SQL, the adjacent ``<FUNCTION>_SQL`` constant holds the equivalent DuckDB query, and
the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialyard.llm.bpe import BytePairCodec
from trialyard.llm.exact_dedup import find_exact_duplicates
from trialyard.llm.labelled import in_fold
from trialyard.llm.language_model import fit_language_model, score_documents
from trialyard.llm.nn_descent import embedding_near_duplicates
from trialyard.llm.packing import tokenise_and_split, pack_pieces
from trialyard.llm.quality import QualityModel, fit_quality, score_quality
from trialyard.llm.simhash import near_duplicates
from trialyard.llm.substrings import remove_repeated_passages
from trialyard.llm.tables import read_table, tokenizer_file
from trialyard.llm.tasks import select_ids_and_texts
from trialyard.llm.toxicity import fit_toxicity, score_toxicity

MIN_COSINE = 0.98
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
PASSAGE_WORDS = 13
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 1024, 2

# Held-out fold for each model, as (fold index, number of folds).
QUALITY_HELD_OUT = (0, 5)
TOXICITY_HELD_OUT = (1, 3)
LANGUAGE_HELD_OUT = (2, 7)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings per label by cosine similarity, and flag each cluster's lowest id as kept."""
    rows, recall = embedding_near_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return rows.withColumns(
        {"kept": F.expr("vec_id <=> component_id"), "audited_recall": F.lit(recall)}
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, tokenizer_file(RANKS_FILE))
    encoded = select_ids_and_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep in each group."""
    decisions = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


EXACT_DEDUP_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM squeezed WINDOW best AS (PARTITION BY content ORDER BY n DESC, doc_id NULLS LAST)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scores.select(*_prediction_columns(QUALITY_HELD_OUT, QUALITY_THRESHOLD))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), PASSAGE_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND {PASSAGE_WORDS - 1} FOLLOWING
    ) AS passage FROM placed
), compared AS (
    SELECT *, place + {PASSAGE_WORDS - 1} <= n
              AND coalesce(min(doc_id) OVER (PARTITION BY passage) < coalesce(doc_id, 9223372036854775807), false)
              AS seen
    FROM passages
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY row ORDER BY place ROWS {PASSAGE_WORDS - 1} PRECEDING) AS removed
    FROM compared
), totals AS (
    SELECT row, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN totals USING (row)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_HELD_OUT, TOXICITY_THRESHOLD), "n_clauses"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters = near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return clusters.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram and neural models, and flag held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HELD_OUT)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence id and offset."""
    return pack_pieces(
        token_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in a sequence, each with its token ids and their CRC32 checksum."""
    pieces = tokenise_and_split(
        docs, tokenizer_file(TOKENIZER_FILE), END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~in_fold(*held_out))
        .selectExpr("doc_id", f"{label_col} AS label")
    )


def _prediction_columns(
    held_out: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
