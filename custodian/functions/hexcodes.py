"""Address and hash text: lower-casing and shape checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"
HASH_PATTERN = r"^0x[0-9a-f]{64}\z"


def is_address(col: Column) -> Column:
    """True when a lower-cased value is ``0x`` plus 40 hex digits."""
    return col.rlike(ADDRESS_PATTERN)


def is_hash(col: Column) -> Column:
    """True when a lower-cased value is ``0x`` plus 64 hex digits."""
    return col.rlike(HASH_PATTERN)


def word_address(word: Column) -> Column:
    """The address held in a 64-digit ABI word: its last 40 hex digits, with ``0x``."""
    return F.concat(F.lit("0x"), F.lower(F.substring(word, -40, 40)))
