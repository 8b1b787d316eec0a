"""Path-safe names for datasets and archives, whose original names may have any length and contain any character."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialyard.functions.text import as_column

# Matching names are short, have no special meaning on any file system, and are not treated as hidden by Spark.
_SAFE_NAME_PATTERN = "[A-Za-z0-9](?:[A-Za-z0-9_.-]{0,100}[A-Za-z0-9])?"

DIGEST_MARKER = "~"


def to_safe_name(name: str) -> str:
    """Return ``name`` if it is path-safe, otherwise its hash, in which case the original must be stored separately."""
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else DIGEST_MARKER + hashlib.sha256(name.encode()).hexdigest()
    )


def to_safe_name_column(name: Column | str) -> Column:
    """Column expression equivalent of ``to_safe_name``."""
    name = as_column(name)
    return F.when(name.rlike(rf"^{_SAFE_NAME_PATTERN}\z"), name).otherwise(
        F.concat(F.lit(DIGEST_MARKER), F.sha2(name, 256))
    )
