"""UUID validation and the placeholder for clients without a valid ID."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all

from ledgerloom.functions.text import build_padded_pattern, extract_trimmed_match

# Client ID assigned to records with a missing or malformed ID.
PLACEHOLDER_ID = "НЕУКАЗАННЫЙ_ID"

_UUID_PATTERN = (
    r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
)


def is_uuid(value: Column) -> Column:
    """Check whether the trimmed value is 8-4-4-4-12 hex digits, ignoring case; false for null."""
    return coalesce(value.rlike(build_padded_pattern(_UUID_PATTERN)), lit(False))


def normalize_id(value: Column) -> Column:
    """Trim and lowercase a UUID, falling back to `PLACEHOLDER_ID` if it is null or invalid."""
    return coalesce(
        lower(extract_trimmed_match(value, _UUID_PATTERN)), lit(PLACEHOLDER_ID)
    )


def find_uuids(text: Column) -> Column:
    """Extract all UUIDs that are not part of a longer token, preserving case."""
    return regexp_extract_all(
        text, lit(rf"(?<![A-Za-z0-9-]){_UUID_PATTERN}(?![A-Za-z0-9-])"), 0
    )
