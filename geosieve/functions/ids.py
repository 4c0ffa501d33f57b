"""Device id checks and pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lower-case version-4 UUID: 8-4-4-4-12 hex digits, each hyphen optional, version digit 4,
# variant 8, 9, a or b. \A and \z anchor the whole text; $ would accept a trailing newline.
UUID_V4_PATTERN = r"\A[a-f0-9]{8}-?[a-f0-9]{4}-?4[a-f0-9]{3}-?[89ab][a-f0-9]{3}-?[a-f0-9]{12}\z"


def is_well_formed_device_id(c: Column) -> Column:
    """True when the lower-cased text is a version-4 UUID and nothing else. Null stays null."""
    return F.lower(c).rlike(UUID_V4_PATTERN)


def device_digest(c: Column) -> Column:
    """32-character lower-case hex MD5 of the lower-cased id; a pseudonym, not anonymisation."""
    return F.md5(F.lower(c))
