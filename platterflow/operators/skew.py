"""Semi joins that stay balanced when one key holds a large share of the rows.

The large side gets a salt derived from a hash of another column (so a
recomputed task produces the same salt), and the key side, one row per key,
is replicated once per salt.  Rows of a hot key then spread over ``salts``
partitions instead of one.  Adaptive skew splitting cannot do this when the
key side comes straight out of an aggregate, which has no exchange of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_semi_join(
    rows: DataFrame, keys: DataFrame, key: str, salt_from: str, salts: int = DEFAULT_SALTS, null_safe: bool = False
) -> DataFrame:
    """Rows of ``rows`` whose ``key`` occurs in ``keys`` (a one-column DataFrame)."""
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)).cast("int"))
    salted_keys = keys.select(
        F.col(keys.columns[0]).alias("_key"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt_k")
    )
    match = salted_rows[key].eqNullSafe(salted_keys["_key"]) if null_safe else salted_rows[key] == salted_keys["_key"]
    joined = salted_rows.join(salted_keys, match & (salted_rows["_salt"] == salted_keys["_salt_k"]), "left_semi")
    return joined.drop("_salt")
