"""A deterministic train/holdout split that remains stable as data is added."""

from pyspark.sql import Column
from pyspark.sql.functions import sha2


def is_held_out(key: Column | str) -> Column:
    """Return true for the 25% of keys whose SHA-256 hash starts with a hex digit from 0 to 3."""
    return sha2(key, 256) < "4"
