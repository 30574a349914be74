"""Column expressions for referrer URLs and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null
from clicksieve.functions.text import contains_any

# The referrer host pattern, user agent keywords that identify bots, and the tracking parameter prefix.
REFERRER_HOST_PATTERN = r"^(?:https?://)?(?:www\.)?([^/:?#]+)"
BOT_KEYWORDS = ("bot", "spider", "crawler", "curl", "wget")
TRACKING_PREFIX = "utm_"

_TRACKING_PARAMETER = rf"(?i)&{TRACKING_PREFIX}[^&]*"


def referrer_domain(url: Column) -> Column:
    """Extract the lowercased referrer host without "www.", or an empty string if there is no host."""
    return fill_null(F.lower(F.regexp_extract(url, REFERRER_HOST_PATTERN, 1)), "")


def is_bot_user_agent(user_agent: Column) -> Column:
    """Check the user agent for bot or command-line client keywords, ignoring case. Propagates nulls."""
    return contains_any(F.lower(user_agent), BOT_KEYWORDS)


def _extract_query_string(url: Column) -> Column:
    """Extract the query string with every parameter, including the first, prefixed by "&"."""
    return F.concat(F.lit("&"), F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1))


def count_tracking_tags(url: Column) -> Column:
    """Count the UTM tracking parameters in the query string. Return 0 for a null URL."""
    return fill_null(
        F.regexp_count(_extract_query_string(url), F.lit(_TRACKING_PARAMETER)), 0
    )


def remove_tracking_tags(url: Column) -> Column:
    """Remove UTM tracking parameters from a URL, dropping the "?" if no parameters remain."""
    url_without_fragment = F.substring_index(url, "#", 1)
    base_url = F.substring_index(url_without_fragment, "?", 1)
    filtered_query = F.regexp_replace(
        _extract_query_string(url), _TRACKING_PARAMETER, ""
    )
    fragment = F.substr(url, F.length(url_without_fragment) + 1)
    cleaned_url = F.concat(
        base_url, F.regexp_replace(filtered_query, r"\A&", "?"), fragment
    )
    return F.when(url_without_fragment.contains("?"), cleaned_url).otherwise(url)
