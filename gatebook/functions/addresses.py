"""Column functions for classifying the client addresses of failed logins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

LOCAL_ADDRESS = "<local machine>"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_PRIVATE_IPV4 = r"\A(?:10|127|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\."
_IPV6 = r"\A(?:[\p{XDigit}.]*+:){2}[\p{XDigit}.:]*+\z"


def address_kind(address: Column) -> Column:
    """Classify an address as ``ipv4``, ``ipv6`` or ``local``, or ``other`` if unrecognized."""
    return (
        when(address.rlike(_IPV4), "ipv4")
        .when(address == LOCAL_ADDRESS, "local")
        .when(address.rlike(_IPV6), "ipv6")
        .otherwise("other")
    )


def subnet(address: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, or an empty string for any other value."""
    network = concat(substring_index(address, ".", 3), lit(".0/24"))
    return when(address.rlike(_IPV4), network).otherwise("")


def is_internal(address: Column) -> Column:
    """Check whether the client is the server itself or is in a private IPv4 range."""
    return (address == LOCAL_ADDRESS) | (
        address.rlike(_IPV4) & address.rlike(_PRIVATE_IPV4)
    )
