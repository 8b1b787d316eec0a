"""Query plans for name normalisation, fuzzy matching and entity resolution of sponsors, companies and conditions."""

from pyspark.sql import DataFrame, SparkSession

from trialyard.analyses import resolution, spellings
from trialyard.plans.sql_parts import PARENTS
from trialyard.sources.tables import read_table, read_trials_and_pharma


def _name_key_sql(column: str) -> str:
    normalised = f"""translate(lower(nfc_normalize({column})), '.,"', '')"""
    return f"trim(regexp_replace({normalised}, '[[:space:]]+', ' ', 'g'), ' ')"


SPONSOR_NAME_VARIANTS_SQL = f"""
SELECT sponsor, name_key, n, sum(n) OVER (PARTITION BY name_key)::BIGINT AS group_n,
       first_value(sponsor) OVER (PARTITION BY name_key ORDER BY n DESC, sponsor) AS main_spelling,
       name_key IN (SELECT {_name_key_sql("parent_company")} FROM {PARENTS}) AS is_pharma
FROM (SELECT sponsor, {_name_key_sql("sponsor")} AS name_key, count(*) AS n FROM trials GROUP BY sponsor)
WHERE name_key <> ''
"""


def sponsor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sponsor name variants, ignoring case, whitespace, punctuation and Unicode composition."""
    return spellings.sponsor_name_variants(*read_trials_and_pharma(spark, data_dir))


def _single_byte_encode_sql(column: str) -> str:
    """Encode each character by its position in the pair's ``alphabet``, as DuckDB measures edit distance in bytes."""
    return f"array_to_string([chr(list_position(alphabet, c)) FOR c IN regexp_extract_all({column}, '(?s).')], '')"


NEAR_MISS_PARENTS_SQL = f"""
WITH candidates AS MATERIALIZED (
    SELECT *, list_distinct(regexp_extract_all(sponsor || parent_company, '(?s).')) AS alphabet
    FROM (SELECT sponsor, count(*) AS n FROM trials WHERE sponsor <> '' AND sponsor NOT IN {PARENTS} GROUP BY 1)
    JOIN (SELECT DISTINCT parent_company FROM pharma WHERE parent_company <> '')
        ON abs(length(sponsor) - length(parent_company)) <= 2 AND levenshtein(sponsor, parent_company) <= 8
)
SELECT sponsor, parent_company,
       levenshtein({_single_byte_encode_sql("sponsor")}, {_single_byte_encode_sql("parent_company")})::INTEGER AS distance,
       n
FROM candidates WHERE distance <= 2
"""


def near_miss_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match sponsors to parent companies at a Levenshtein distance of one or two."""
    return spellings.fuzzy_match_parents(*read_trials_and_pharma(spark, data_dir))


def resolve_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name to a canonical organisation and rank the resolved non-pharmaceutical sponsors."""
    return resolution.resolve_organisations(*read_trials_and_pharma(spark, data_dir))


def condition_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each condition name to its canonical form and rank the resolved conditions."""
    return resolution.condition_synonyms(read_table(spark, data_dir, "trials"))
