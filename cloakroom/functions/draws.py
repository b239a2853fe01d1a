"""Deterministic pseudorandom values derived from a secret seed and a key.

``rand(seed)`` depends on the partitioning and can be predicted from a few of its values. A keyed
SHA-256 gives the same value on every retry and reveals nothing without the seed.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloakroom.functions.numbers import round_half_away

Seed = int | str

# Thirteen hex digits are 52 bits, which a double can represent exactly.
_HEX_DIGITS = 13


def resolve_seed(seed: Seed | None) -> Seed:
    """Return ``seed``, or generate a random 128-bit seed if it is ``None``."""
    return secrets.token_hex(16) if seed is None else seed


def keyed_digest(seed: Seed, key: Column) -> Column:
    """Return the hex SHA-256 of ``<seed>:<key>``, or null if the key is null."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)


def uniform(seed: Seed, key: Column) -> Column:
    """Return a uniform value in [0, 1) for each key. A null key is treated as an empty string."""
    digest = keyed_digest(seed, F.coalesce(key.cast("string"), F.lit("")))
    bits = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
    return bits / float(16**_HEX_DIGITS)


def day_offset(seed: Seed, key: Column, lo: int, hi: int) -> Column:
    """Return an integer day offset for each key, between inclusive bounds given in either order.

    The sampled value is rounded, so each bound is half as likely as a value between them.
    """
    lo, hi = sorted((lo, hi))
    if lo == hi:
        return F.lit(lo).cast("int")
    return round_half_away(uniform(seed, key) * float(hi - lo) + float(lo)).cast("int")
