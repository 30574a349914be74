"""Hash-based identifiers that are deterministic across runs and platforms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_ID_SPACE = 1_000_000
USER_ID_DIGITS = 7
FINGERPRINT_DIGITS = 16
SALT_BUCKETS = 256

_WORD_DIGITS = 8
_DIGEST_DIGITS = 64
_MAX_MODULO = 2**31


def stable_hash(*values: Column, modulo: int = 10**9) -> Column:
    """Return the full SHA-256 digest of the "|"-delimited values as an unsigned integer, modulo ``modulo``.

    Spark has no 256-bit numeric type, so the digest is reduced 32 bits at a time using Horner's rule.
    """
    if not 0 < modulo <= _MAX_MODULO:
        raise ValueError(f"modulo must lie between 1 and {_MAX_MODULO}, not {modulo}")
    digest = F.sha2(F.concat_ws("|", *values), 256)
    remainder = F.lit(0).cast("long")
    for start in range(1, _DIGEST_DIGITS, _WORD_DIGITS):
        word = F.conv(F.substring(digest, start, _WORD_DIGITS), 16, 10).cast("long")
        remainder = (remainder * 16**_WORD_DIGITS + word) % modulo
    return remainder


def derive_user_id(ip: Column, device: Column, os: Column) -> Column:
    """Derive a pseudonymous user ID, such as "U0012345", from the IP, device model and OS."""
    user_hash = stable_hash(ip, device, os, modulo=USER_ID_SPACE)
    return F.concat(F.lit("U"), F.lpad(user_hash.cast("string"), USER_ID_DIGITS, "0"))


def device_fingerprint(
    device: Column, os: Column, app: Column, channel: Column
) -> Column:
    """Hash the device, OS, app and publisher channel into a 16-digit hex fingerprint."""
    return F.substring(
        F.md5(F.concat_ws("-", device, os, app, channel)), 1, FINGERPRINT_DIGITS
    )


def deterministic_random(seed: int, *keys: str) -> Column:
    """Return a uniformly distributed 64-bit integer that depends only on the seed and the key columns.

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    ``xxhash64`` skips nulls, so each key's null flag is hashed as well.
    """
    return F.xxhash64(F.lit(seed), *keys, *(F.col(key).isNull() for key in keys))


def salt(id_column: str) -> Column:
    """Derive a salt in ``[0, SALT_BUCKETS)`` from a unique ID, used to distribute a skewed key across tasks."""
    return F.pmod(F.xxhash64(id_column), F.lit(SALT_BUCKETS))
