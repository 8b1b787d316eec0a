"""Exact deduplication as a stateful stream, using only DataFrame operations.

Texts are duplicates if they are identical after removing all whitespace. Each duplicate group keeps the row with the
most code points, with ties broken by the smallest ``doc_id``.

New files pass through two streaming queries. The first logs a digest of every row. The second maintains one RocksDB
state entry per digest, with no expiry: the occurrence count, and the id and locator of the row to keep. No text is
stored in state. When a digest occurs more than once, the texts are fetched by locator and compared byte for byte
before any row is marked as a duplicate.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trialyard.llm.stored import StoredCorpus
from trialyard.operators.skew import find_hot_keys_if_large, skew_join
from trialyard.storage.files import FileSystem, escape_glob
from trialyard.storage.scratch import materialize, scratch_folder
from trialyard.storage.table import create_empty_df
from trialyard.streaming.job import start_with_rocksdb_state

WHITESPACE = " \t\n\v\f\r"

FILES_PER_BATCH = 10_000

# Sort key within a duplicate group; the row with the lowest value is kept.
_CANDIDATE_TYPE = "struct<brevity: int, unnamed: boolean, doc_id: bigint, locator: struct<file: string, row: bigint>>"
_OCCURRENCE_SCHEMA = f"digest binary, claim {_CANDIDATE_TYPE}"


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


class ExactDedupStream:
    """Incrementally deduplicates a growing ``corpus``, storing its log and state under ``folder``.

    A new instance on the same folder resumes from the checkpoint and hashes only new files. Results are correct for
    any ``digest`` function, since hash collisions are resolved by comparing bytes.
    """

    def __init__(
        self,
        corpus: StoredCorpus,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = corpus.spark
        self.corpus = corpus
        self.folder = folder
        self.digest = digest

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Process all new files and update the state."""
        candidate = F.expr(
            "struct(-length(coalesce(text, '')), doc_id IS NULL, doc_id, locator)"
        ).cast(_CANDIDATE_TYPE)
        new_docs = self.corpus.stream(files_per_batch, "doc_id", "text")
        occurrences = new_docs.select(
            self.digest(_normalized_content()).alias("digest"), candidate.alias("claim")
        )
        self._run(
            occurrences.writeStream.format("parquet").option(
                "path", f"{self.folder}/sightings"
            ),
            "logging",
        )

        reader = self.spark.readStream.schema(_OCCURRENCE_SCHEMA).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
        by_digest = reader.parquet(escape_glob(f"{self.folder}/sightings")).groupBy(
            "digest"
        )
        index = by_digest.agg(F.count("*"), F.min("claim"))
        self._run(index.writeStream.format("noop").outputMode("update"), "index")

    def result(self) -> DataFrame:
        """Return the deduplication decision for every row processed so far; see ``find_exact_duplicates``.

        A longer duplicate that arrives later replaces the kept row, so decisions are computed from state on demand.
        A single scan fetches the texts of all rows that share a digest.
        """
        occurrences = self.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            escape_glob(f"{self.folder}/sightings")
        )
        hot_keys = find_hot_keys_if_large(occurrences, ["digest"])
        joined = materialize(
            skew_join(
                occurrences,
                self._index().filter("copies > 1"),
                "digest",
                "left",
                hot_keys,
            ),
            "rows",
        )
        unique_rows = joined.filter("copies IS NULL").selectExpr(
            "digest", "claim", "1L AS copies", "claim AS keeper"
        )
        return unique_rows.unionByName(
            self._verified(joined.filter("copies IS NOT NULL"), hot_keys)
        ).selectExpr(
            "claim.doc_id",
            "keeper.doc_id AS keep_id",
            "copies AS group_size",
            "claim.locator = keeper.locator AS kept",
            "lower(hex(digest)) AS digest",
            "claim.locator",
        )

    def _verified(self, candidates: DataFrame, hot_keys: list[int]) -> DataFrame:
        """Compare each candidate's bytes with the kept row's, splitting hash collisions into separate groups."""
        with_locator = candidates.withColumn("locator", F.col("claim.locator"))
        texts = materialize(
            with_locator.join(
                self.corpus.fetch(with_locator, _normalized_content()), "locator"
            ),
            "hits",
        )
        kept_texts = texts.filter("locator = keeper.locator").selectExpr(
            "digest", "content AS original"
        )
        text_pairs = skew_join(texts, kept_texts, "digest", hot=hot_keys)
        checked = materialize(
            text_pairs.select(
                *candidates.columns, F.expr("nullif(content, original) AS other")
            ),
            "checked",
        )
        if checked.filter("other IS NOT NULL").isEmpty():
            return checked.drop("other")
        variants = checked.selectExpr("digest", "struct(other) AS variant", "claim")
        groups = variants.groupBy("digest", "variant").agg(
            F.expr("count(*) AS copies"), F.expr("min(claim) AS keeper")
        )
        return skew_join(variants, groups, ["digest", "variant"]).drop("variant")

    def _index(self) -> DataFrame:
        checkpoint = f"{self.folder}/index"
        if (
            FileSystem(self.spark, checkpoint).last_name(
                f"{checkpoint}/commits", "[0-9]*"
            )
            is None
        ):
            return create_empty_df(
                self.spark, f"digest binary, copies bigint, keeper {_CANDIDATE_TYPE}"
            )
        state = self.spark.read.format("statestore").load(checkpoint)
        return state.select("key.*", "value.*").toDF("digest", "copies", "keeper")

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        configured_writer = writer.option(
            "checkpointLocation", f"{self.folder}/{checkpoint_name}"
        ).trigger(availableNow=True)
        start_with_rocksdb_state(self.spark, configured_writer).awaitTermination()


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, hexadecimal ``digest`` and ``locator``.

    Null, empty and whitespace-only texts form one group. Null ids sort last. Ties on length and id, including fully
    identical rows, are broken by storage order, so exactly one row per group is ``kept``. Other columns are ignored,
    and empty input returns no rows.
    """
    return _compute_dedup_decisions(StoredCorpus.of(docs))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    corpus = StoredCorpus.of(docs)
    return corpus.without(_compute_dedup_decisions(corpus).filter("NOT kept"))


def _compute_dedup_decisions(corpus: StoredCorpus) -> DataFrame:
    stream = ExactDedupStream(corpus, scratch_folder(corpus.spark, "exact-dedup"))
    stream.catch_up()
    return stream.result()


def _normalized_content() -> Column:
    text = F.coalesce("text", F.lit(""))
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text.cast("binary").alias("content")
