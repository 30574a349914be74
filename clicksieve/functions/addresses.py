"""IPv4 address expressions. Addresses are stored as strings so that invalid values can be reported as received."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.text import strip

# The sentinel that collectors write for a missing IP, and the broadcast address, which no real client can have.
PLACEHOLDER_IP = "999.999.999.999"
BROADCAST_IP = "255.255.255.255"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


def int_to_ipv4(number: Column) -> Column:
    """Format the low 32 bits of an integer as a dotted quad, most significant byte first."""
    octets = [
        F.shiftright(number, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    ]
    return F.when(number.isNotNull(), F.concat_ws(".", *octets))


def ipv4_to_int(address: Column) -> Column:
    """Convert an IPv4 address to an integer, or null if it is invalid."""
    octets = F.split(validate_ipv4(address), r"\.").cast("array<long>")
    return F.aggregate(
        octets, F.lit(0).cast("long"), lambda acc, octet: acc * 256 + octet
    )


def is_dotted_quad(address: Column) -> Column:
    """Check for exactly four dot-separated groups of one to three digits, without validating their range."""
    return address.rlike(r"\A\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z")


def is_valid_ipv4(address: Column) -> Column:
    """Check for a dotted quad with no octet above 255. Allows leading zeros and propagates nulls."""
    return address.rlike(rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z")


def validate_ipv4(address: Column) -> Column:
    """Return the address unchanged if it is valid, otherwise null."""
    return F.when(is_valid_ipv4(address), address)


def clean_ip(address: Column) -> Column:
    """Trim whitespace and replace the placeholder IP with null. Other invalid addresses are preserved."""
    return F.nullif(strip(address), F.lit(PLACEHOLDER_IP))


def subnet_of(address: Column) -> Column:
    """Return the /24 subnet in CIDR notation, such as "10.0.3.0/24", or null if the address is invalid."""
    network = F.regexp_replace(
        F.substring_index(validate_ipv4(address), ".", 3), r"\b0+(?=\d)", ""
    )
    return F.concat(network, F.lit(".0/24"))
