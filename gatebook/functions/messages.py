"""Column functions for extracting the login name and client address from failed-login messages.

The typical format is ``Login failed for user '<login>'. Reason: <text> [CLIENT: <address>]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    position,
    rtrim,
    substring,
    translate,
)

from gatebook.functions.text import first_match

# Literals from the server's message, and the character limits used to parse existing rows.
LOGIN_FAILED_PREFIX = "Login failed for "
CLIENT_MARKER = "[CLIENT: "
LOGIN_SEARCH_LENGTH = 150
POSITIONAL_MESSAGE_WIDTH = 250
POSITIONAL_SEARCH_LENGTH = 50


def message_login_name(message: Column) -> Column:
    """Extract the first quoted string after the prefix; null if not closed within the search limit.

    Messages in other languages are searched from the offset where the prefix would end.
    """
    prefix = (
        f"(?>.*?{re.escape(LOGIN_FAILED_PREFIX)}|.{{{len(LOGIN_FAILED_PREFIX) - 1}}})"
    )
    return first_match(
        message, rf"(?is)\A{prefix}[^']*+'([^']{{0,{LOGIN_SEARCH_LENGTH - 1}}}+)'"
    )


def message_client_address(message: Column) -> Column:
    """Extract the address from the trailing ``[CLIENT: ...]``, or return null if there is none.

    Uses the last marker, so a marker injected into the login name cannot spoof the address.
    """
    return first_match(message, rf"(?s)\A(?>.*{re.escape(CLIENT_MARKER)})(.*)\] *\z")


def positional_client_address(message: Column) -> Column:
    """Extract the address as stored in legacy rows: the text after the first colon near the end.

    The result is incorrect for long messages and short reasons. Use only to explain stored values.
    """
    truncated = substring(message, 1, POSITIONAL_MESSAGE_WIDTH)
    search_start = greatest(length(rtrim(truncated)) - POSITIONAL_SEARCH_LENGTH, lit(1))
    address_start = position(lit(":"), truncated, search_start) + len(": ")
    return translate(
        substring(truncated, address_start, POSITIONAL_SEARCH_LENGTH), "]", ""
    )
