"""Rules that map variable program names to canonical names.

Some programs include a process id or a message id in their name. Without normalization, each of
their connections would become a new identity in the inventory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from gatebook.functions.text import has_prefix


@dataclass(frozen=True)
class ProgramRule:
    """Use ``label`` as the program name if ``field`` starts with ``prefix`` (case-insensitive)."""

    field: str
    prefix: str
    label: str


ProgramRules = Sequence[ProgramRule]

# Covers the built-in Database Mail, and service-bus accounts, whose program names vary per message.
DEFAULT_RULES = (
    ProgramRule("client_app_name", "DatabaseMail - ", "DatabaseMail"),
    ProgramRule("session_nt_username", "CORP\\SVC_BUS", "service-bus"),
)


def canonical_program_name(rules: ProgramRules = DEFAULT_RULES) -> Column:
    """Return the label of the first rule matching a shredded login, or its ``client_app_name``."""
    labels = [when(has_prefix(rule.field, rule.prefix), rule.label) for rule in rules]
    return coalesce(*labels, col("client_app_name"))
