"""A table-backed Bloom filter for compact set membership tests with no false negatives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialyard.storage.table import Table

# These settings give a false positive rate of about 1 in 700.
BLOOM_BITS_PER_KEY = 24
BLOOM_HASHES = 7


class BloomFilter:
    """A blocked Bloom filter stored as a table of 64-bit words, sized at three bytes per key.

    All bits for a key fall in a single word, so building is a group-by and probing is a join. The filter does
    not need to fit in one machine's memory.

    Setting ``max_words`` caps the size at the cost of a higher false positive rate. A capped filter is
    broadcast, so the probe rows are not shuffled and may contain duplicate keys.
    """

    def __init__(self, table: Table, max_words: int | None = None):
        self.table = table
        self.max_words = max_words

    def build(self, df: DataFrame, column: str) -> None:
        """Build the filter from the non-null values of ``column``, overwriting the stored table."""
        # Duplicate keys set the same bits, so no shuffle is needed to deduplicate them.
        keys = df.filter(F.isnotnull(column))
        num_words = (
            64
            + keys.agg(F.approx_count_distinct(column)).first()[0]
            * BLOOM_BITS_PER_KEY
            // 64
        )
        if self.max_words:
            num_words = min(num_words, self.max_words)
        words = (
            keys.select(*_word_and_bits(column, num_words))
            .groupBy("word")
            .agg(F.expr("bit_or(bits) AS set_bits"))
        )
        self.table.replace(words.withColumn("n_words", F.lit(num_words)))

    def screen(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true for all members and false for nearly all non-members.

        Keys in ``df`` should be distinct unless ``max_words`` is set.
        """
        words = self.table.read()
        first_row = words.first()
        probes = df.select(
            "*", *_word_and_bits(column, first_row.n_words if first_row else 1)
        )
        if self.max_words:
            words = F.broadcast(words)
        joined = probes.join(words.drop("n_words"), "word", "left")
        return joined.selectExpr(
            *df.columns, f"(set_bits & bits) <=> bits AS {flag_col}"
        )


def _word_and_bits(column: str, num_words: int) -> list[Column]:
    # A shift uses only the low six bits of its distance, so each mask takes the next six bits of the same hash.
    masks = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, {column}), {6 * i}) & 63))"
        for i in range(BLOOM_HASHES)
    )
    return [
        F.expr(f"pmod(xxhash64({column}), {num_words}) AS word"),
        F.expr(f"{' | '.join(masks)} AS bits"),
    ]
