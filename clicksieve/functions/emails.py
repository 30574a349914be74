"""Email address cleaning, validation and risk checks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null
from clicksieve.functions.text import contains_any

# Disposable email domains, used for IP risk scoring and per-ad counts respectively.
RISKY_DOMAINS = ("mailinator.com", "tempmail.com", "dispostable.com")
TEMPORARY_DOMAINS = ("tempmail.com", "mailinator.com", "10minutemail.com")

# Patterns for a well-formed email, an obfuscated "@", and the characters removed during cleaning.
VALID_EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
OBFUSCATED_AT_PATTERN = r"\(at\)|\[at\]"
INVALID_CHARACTERS_PATTERN = r"[^a-z0-9@._-]+"


def validate_email(email: Column) -> Column:
    """Return the lowercased email if it is already well-formed, otherwise null."""
    return F.when(email.rlike(VALID_EMAIL_PATTERN), F.lower(email))


def clean_email(email: Column) -> Column:
    """Lowercase the email, deobfuscate "@" and remove invalid characters. Return null if it is still malformed."""
    deobfuscated = F.regexp_replace(F.lower(email), OBFUSCATED_AT_PATTERN, "@")
    cleaned = F.regexp_replace(deobfuscated, INVALID_CHARACTERS_PATTERN, "")
    return F.regexp_substr(cleaned, F.lit(VALID_EMAIL_PATTERN))


def is_risky_email(email: Column, domains: Sequence[str] = RISKY_DOMAINS) -> Column:
    """Check whether any of ``domains`` is a substring of the email, so subdomains also match. Never returns null."""
    return fill_null(contains_any(F.lower(email), domains), False)


def is_temporary_email(
    email: Column, domains: Sequence[str] = TEMPORARY_DOMAINS
) -> Column:
    """Check whether the text after the first "@" exactly matches one of ``domains``. Never returns null."""
    return fill_null(
        F.regexp_extract(email, r"(?s)@(.*)", 1).isin(list(domains)), False
    )


def mailbox_of(email: Column) -> Column:
    """Canonicalize an email by removing the plus tag, dots and underscores from its local part.

    Return null unless the email has exactly one "@" and both the normalized local part and the domain are non-empty.
    """
    untagged_local_part = F.substring_index(F.substring_index(email, "@", 1), "+", 1)
    local_part = F.translate(untagged_local_part, "._", "")
    return F.when(
        email.rlike(r"\A[^@]*@[^@]+\z") & (local_part != ""),
        F.concat(local_part, F.lit("@"), F.substring_index(email, "@", -1)),
    )
