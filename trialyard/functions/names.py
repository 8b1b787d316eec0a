"""Normalized keys for matching spelling variants of the same name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialyard.functions.text import as_column, remove_pattern

# Company legal suffixes, as normalized by ``loose_key``.
LEGAL_FORMS = (
    "ab",
    "ag",
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "kg",
    "kk",
    "limited",
    "llc",
    "llp",
    "ltd",
    "nv",
    "plc",
    "pty",
    "sa",
    "sarl",
    "spa",
    "srl",
)


def name_key(column: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, remove ``.,"`` and collapse whitespace."""
    return _collapse_separators(
        F.translate(_normalize_and_lower(column, "NFC"), '.,"', ""), r"\s+"
    )


def loose_key(column: Column | str) -> Column:
    """Normalize a name to lowercase words, stripping accents and punctuation and replacing ``&`` with ``and``."""
    stripped = remove_pattern(
        _normalize_and_lower(column, "NFKD"), r"[\p{InCombiningDiacriticalMarks}.'’]"
    )
    return _collapse_separators(
        F.replace(stripped, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{M}\p{N}+]+"
    )


def without_legal_form(key: Column | str) -> Column:
    """Strip a leading ``the`` and trailing legal suffixes from a ``loose_key``, always keeping at least one word."""
    return remove_pattern(
        remove_pattern(key, "^(?:the )++"),
        rf"(?: (?:{'|'.join(LEGAL_FORMS)})(?= |\z))++\z",
    )


def is_single_typo(
    left: Column | str, right: Column | str, distance: Column | str
) -> Column:
    """Check whether two strings at the given edit distance differ by a single edit or a transposition."""
    distance = as_column(distance)
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    return (distance == 1) | ((distance == 2) & is_anagram)


def qualifiers(key: Column | str) -> Column:
    """Extract numbers from a ``loose_key``, plus single letters and Roman numerals after the first word.

    These distinguish names such as ``hepatitis b`` and ``hepatitis c``.
    """
    return F.regexp_extract_all(key, F.lit(r"\p{N}+|(?<= )(?:[ivx]+|\p{L})(?= |\z)"), 0)


def _collapse_separators(column: Column, separator_pattern: str) -> Column:
    return F.trim(F.regexp_replace(column, separator_pattern, " "))


def _normalize_and_lower(column: Column | str, form: str) -> Column:
    """Apply Unicode normalization and convert to lowercase.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Deduplicate names before applying it.
    """
    return F.pandas_udf(lambda names: names.str.normalize(form).str.lower(), "string")(
        column
    )
