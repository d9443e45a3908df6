"""Heuristic quality rules, kept as a ledger of failure bits. Built-in functions only.

Reading the texts is the costly part, so it happens once: the ledger holds each document's
measurements and one bit per failed rule. Policies, comparisons between their versions and
ablations then need only bit operations on the stored ledger.

Every input row gives one ledger row, so repeated rows repeat and kept columns may hold nulls. A
null text counts as empty: it measures 0 throughout and fails only ``too_few_words``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
_START_BITS = 31

# When each rule fails. A rule's place is its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "placeholder_text": "n_placeholders > 0",
}
BASE_RULES = ("too_few_words", "repeated_windows")


def rule_bitmask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def fails_any(rules: Iterable[str]) -> Column:
    """Whether a ledger row fails one of the named rules."""
    return col("failed_bits").bitwiseAND(rule_bitmask(rules)) != 0


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document for any ``fatal`` rule, or for more than ``tolerance`` ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """The verdict on a document with these bits."""
        minor_failures = bit_count(failed_bits.bitwiseAND(rule_bitmask(self.minor)))
        is_sound = failed_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0
        return is_sound & (minor_failures <= self.tolerance)


BASE_POLICY = QualityPolicy(1, fatal=BASE_RULES)
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_RULES,
        "symbol_heavy",
        "few_letter_words",
        "shouting",
        "placeholder_text",
    ),
    minor=(
        "duplicate_lines",
        "short_words",
        "long_words",
        "bullet_lines",
        "ellipsis_lines",
    ),
    tolerance=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Per row, ``keep``, the measurements of its whole ``text``, and ``failed_bits``.

    A kept column that has the name of a ledger column gives way to it. Nothing is shuffled.
    """
    # As the output of a generator, the measurements are not computed again by later filters.
    measured = inline(
        array(_text_metrics(coalesce(col("text").cast("string"), lit(""))))
    )
    taken = [*docs.select(measured).columns, "failed_bits"]
    kept = [name for name in keep if name.lower() not in taken]
    bits = [
        shiftleft(expr(rule).cast("long"), bit)
        for bit, rule in enumerate(RULES.values())
    ]
    return docs.select(*kept, measured).withColumn(
        "failed_bits", reduce(_bitwise_or, bits)
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add or replace ``kept`` and the ``policy_version`` that decided it."""
    verdict = policy.keeps(col("failed_bits"))
    return ledger.withColumns({"kept": verdict, "policy_version": lit(policy.version)})


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, with all their columns unchanged."""
    ledger = compute_quality_metrics(
        docs.select("text", struct("*").alias("row")), keep=["row"]
    )
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """What each rule costs under each policy, from the counts of the distinct bit patterns.

    Per ``policy_version`` and ``rule``: ``n_kept`` by the policy, ``n_failed`` by the rule, the
    ``n_regained`` and ``words_regained`` if that rule alone were dropped, and ``implied_bits``,
    the rules that fail whenever it does (null if it never fails). An empty ledger gives no rows.
    """
    patterns = ledger.groupBy("failed_bits").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    bits = col("failed_bits")
    cases = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            fails_any([rule]).alias("fails"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(bits.bitwiseAND(~rule_bitmask([rule]))).alias("kept_without"),
        )
        for policy in policies
        for rule in RULES
    ]

    def total(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    regained = col("kept_without") & ~col("kept")
    return (
        patterns.select("*", inline(array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            total("n", col("kept")).alias("n_kept"),
            total("n", col("fails")).alias("n_failed"),
            total("n", regained).alias("n_regained"),
            total("words", regained).alias("words_regained"),
            bit_and(when(col("fails"), bits)).alias("implied_bits"),
        )
    )


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


def _text_metrics(text: Column) -> Column:
    def count_matching(values: Column, pattern: str) -> Column:
        return size(F.filter(values, lambda value: value.rlike(pattern)))

    def measurements(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_letter_words": count_matching(words, r"\p{L}"),
            "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_bullet_lines": count_matching(lines, r"\A\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
            "n_placeholders": regexp_count(text, lit("(?i)lorem ipsum")),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in values.items()]
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: measurements(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window that occurs twice.

    Sorting brings equal windows together. Numbers sort far faster than strings, so all windows are
    sorted by a hash, and only those that share theirs by their words.
    """

    def words_from(start: Column) -> list[Column]:
        return [get(words, start + n) for n in range(_WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*words_from(start)), _START_BITS).bitwiseOR(start)

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *words_from(start)).alias("words"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        def added(start: Column, place: Column) -> Column:
            return least(start - get(starts, place - 1), lit(_WINDOW_WORDS))

        return aggregate(transform(starts, added), lit(0), lambda total, n: total + n)

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    suspects = _find_duplicates(
        transform(starts, hashed), lambda key: shiftright(key, _START_BITS)
    )
    repeated = _find_duplicates(
        transform(suspects, spelled), lambda window: window["words"]
    )
    count = _let(sort_array(repeated["start"]), covered)
    return when(size(words) > _WINDOW_WORDS, count).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The ``values`` whose ``key``, the part that they sort by first, another one has too."""

    def in_order(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before, after = (key(get(ordered, place + step)) for step in (-1, 1))
            return (key(own) == before) | (key(own) == after)

        return F.filter(ordered, has_twin)

    return _let(sort_array(values), in_order)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever it is mentioned."""
    return transform(array(value), lambda bound: use(bound))[0]
