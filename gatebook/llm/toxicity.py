"""Score the toxicity of deobfuscated texts using a lexicon learned from labelled documents.

Texts first pass through :mod:`gatebook.llm.deobfuscation`, in both training and scoring. A term's
weight is the probability that it is one of the few abusive terms, times the toxic fraction of the
documents containing it. A text's evidence is the surprisal of all its distinct words being
harmless, so one clear insult outweighs two ambiguous words. Evidence is calibrated to a probability
using leave-one-out estimates on the labelled texts. It may count for more in a short post, where a
word is less likely to occur by chance, but the length adjustment is capped: an insult counts the
same in a book-length text as in a single page.

Words too rare to estimate individually are grouped by prefix. These stems also cover word forms
not seen in training.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    try_divide,
    when,
)

from gatebook.distributed.workspace import checkpoint_to_parquet
from gatebook.llm.batches import (
    Batches,
    split_batches_by_size,
    map_batches,
    map_texts,
    owners,
    find_run_starts,
    sanitize_text,
)
from gatebook.llm.characters import CharacterBatch, CharacterTable, hash_strings
from gatebook.llm.deobfuscation import Deobfuscator, fit_character_model
from gatebook.llm.labels import with_labels
from gatebook.llm.logistic import LinearModel, calibrate, sigmoid

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARKER = "-"
_RARE_WORD_DOC_THRESHOLD = 3
_FORMS_PER_TEXT = 3
# Prior: the expected number of abusive terms, and the fraction of their occurrences in toxic texts.
_ABUSIVE_TERMS, _ABUSIVE_PRECISION = 100, 0.95
_MIN_WEIGHT = 0.25
# Evidence is capped at this surprisal, and text length is clipped to this range of word counts.
_MOST_EVIDENCE, _LINE_AND_PAGE = 20.0, (10, 500)
# Bin width for evidence and log length in the calibration histogram.
_BIN_WIDTH = 0.05
_SKETCH_COLUMNS = ("texts", "left_words", "right_words")
_SKETCH_BITS = 64


@dataclass(frozen=True)
class Lexicon:
    """Weights for words and stems. Stems are marked with a trailing hyphen."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, texts: pa.Array) -> np.ndarray:
        """Return two rows: each deobfuscated text's evidence and its centred log length."""
        words, rows = _tokenize_words(texts)
        forms = [words.dictionary]
        for n in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(words.dictionary, 0, n)
            forms.append(pc.binary_join_element_wise(stems, STEM_MARKER, ""))
        term_indices = (
            pc.index_in(pa.concat_arrays(forms), self.terms).fill_null(-1).to_numpy()
        )
        weights = (
            np.append(self.weights, 0.0)[term_indices]
            .reshape(len(forms), -1)
            .max(axis=0)
        )

        codes = words.indices.to_numpy()
        is_term = weights[codes] >= _MIN_WEIGHT
        pair_rows, pair_codes = _distinct_pairs(rows[is_term], codes[is_term])
        surprisal = np.bincount(pair_rows, -np.log1p(-weights[pair_codes]), len(texts))
        n_words = np.bincount(rows, minlength=len(texts)).clip(*_LINE_AND_PAGE)
        log_length = np.log(n_words) - np.log(_LINE_AND_PAGE).mean()
        return np.array([np.minimum(surprisal, _MOST_EVIDENCE), log_length])


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation character model, a lexicon, and a calibration from evidence to log-odds."""

    character_model: np.ndarray
    lexicon: Lexicon
    calibration: LinearModel

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, a ``score`` from 0 to 1 and its ``evidence`` for each row.

        Only ``text`` is scored, without truncation. Null or empty text gets the minimum score, the
        same as text with no lexicon terms. There is no shuffle: duplicate rows are preserved, and
        ``keep`` columns may contain nulls.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def compute_scores(texts: pa.Array) -> list[np.ndarray]:
            model = broadcast_model.value
            evidence, log_length = model.lexicon.weigh(
                model.restorer.restore(texts)
            ).round(9)
            log_odds = model.calibration(_calibration_features(evidence, log_length))
            min_log_odds = model.calibration(_calibration_features(*np.zeros((2, 1))))
            return [sigmoid(np.maximum(log_odds, min_log_odds)).round(9), evidence]

        return map_texts(docs, compute_scores, "score double, evidence double", keep)

    def restore(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and each row's deobfuscated text as ``restored``."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "restored string"
        return map_texts(
            docs,
            lambda texts: [broadcast_model.value.restorer.restore(texts)],
            schema,
            keep,
        )

    @cached_property
    def restorer(self) -> Deobfuscator:
        """The deobfuscator built from the character model."""
        return Deobfuscator(self.character_model)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the lexicon and calibration on labelled ones.

    ``labels`` has ``doc_id`` and ``toxic``; see ``with_labels``. All terms that reach the minimum
    weight are collected, so fitting fails if they exceed ``spark.driver.maxResultSize``. Unless
    both classes contain words, the lexicon is empty and every text scores 0.5.
    """
    empty_lexicon = Lexicon(pa.array([], pa.string()), np.zeros(0))
    model = ToxicityModel(
        fit_character_model(docs), empty_lexicon, LinearModel(np.zeros(4))
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    labelled = with_labels(texts, labels, "toxic", "inner").select("text", "label")
    counts = checkpoint_to_parquet(_count_words(labelled, model))
    n_words, n_toxic, n_clean = counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return model

    weight = partial(
        _term_weight,
        n_toxic / (n_toxic + n_clean),
        min(_ABUSIVE_TERMS / n_words, 0.005),
    )
    weight_cols = {
        "weight": weight(),
        "without_clean": weight(0),
        "without_toxic": weight(1),
    }
    terms = (
        counts.unionByName(_count_stems(counts))
        .withColumns(weight_cols)
        .select("term", *weight_cols)
    )
    selected_terms = terms.filter(col("without_clean") >= _MIN_WEIGHT)
    table = selected_terms.toArrow().sort_by("term")
    lexicon, *leave_one_out_lexicons = (
        Lexicon(table["term"].combine_chunks(), table[name].to_numpy())
        for name in weight_cols
    )
    return replace(
        model,
        lexicon=lexicon,
        calibration=_fit_calibration(labelled, model, leave_one_out_lexicons),
    )


def _fit_calibration(
    labelled: DataFrame, model: ToxicityModel, lexicons_by_label: Sequence[Lexicon]
) -> LinearModel:
    """Fit the calibration on a fixed-size histogram of evidence, log length and label."""
    broadcast_state = labelled.sparkSession.sparkContext.broadcast(
        (model, lexicons_by_label)
    )

    def bin_features(batches: Batches) -> Batches:
        model, lexicons_by_label = broadcast_state.value
        for chunk in split_batches_by_size(batches, "text"):
            for label, lexicon in enumerate(lexicons_by_label):
                texts = chunk.filter(pc.equal(chunk["label"], label))
                bins = np.round(
                    lexicon.weigh(model.restorer.restore(texts["text"])) / _BIN_WIDTH
                )
                yield pa.record_batch(
                    [*bins, texts["label"]], ["evidence", "length", "label"]
                )

    binned = map_batches(
        labelled, bin_features, "evidence double, length double, label int"
    )
    histogram = np.array(sorted(binned.groupBy(*binned.columns).count().collect())).T
    return calibrate(_calibration_features(*histogram[:2] * _BIN_WIDTH), *histogram[2:])


def _calibration_features(evidence: np.ndarray, log_length: np.ndarray) -> np.ndarray:
    """Build the calibration feature matrix.

    Texts with no lexicon terms get their own base rate, so toxic ones do not bias the curve.
    """
    has_term = evidence > 0
    return np.column_stack(
        [has_term, np.log(evidence + _BIN_WIDTH), has_term * log_length]
    )


def _count_words(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each word; sketch its toxic contexts."""
    broadcast_model = labelled.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Batches) -> Batches:
        for chunk in split_batches_by_size(batches, "text"):
            words, rows = _tokenize_words(
                broadcast_model.value.restorer.restore(chunk["text"])
            )
            is_toxic = chunk["label"].to_numpy() == 1
            codes = words.indices.to_numpy()
            vocab_size = len(words.dictionary)
            pair_rows, pair_codes = _distinct_pairs(rows, codes)
            columns = {
                "term": words.dictionary,
                "toxic": np.bincount(
                    pair_codes[is_toxic[pair_rows]], minlength=vocab_size
                ),
                "clean": np.bincount(
                    pair_codes[~is_toxic[pair_rows]], minlength=vocab_size
                ),
            }
            toxic_indices = np.flatnonzero(is_toxic[rows])
            text_hashes = hash_strings(chunk["text"])[rows[toxic_indices]]
            word_hashes = hash_strings(words.dictionary)
            context_hashes = [text_hashes]
            for neighbours in (
                np.maximum(toxic_indices - 1, 0),
                np.minimum(toxic_indices + 1, len(rows) - 1),
            ):
                has_neighbour = (rows[neighbours] == rows[toxic_indices]) & (
                    neighbours != toxic_indices
                )
                context_hashes.append(
                    np.where(has_neighbour, word_hashes[codes[neighbours]], text_hashes)
                )
            for name, hashes in zip(_SKETCH_COLUMNS, context_hashes):
                sketch = np.zeros(vocab_size, np.uint64)
                np.bitwise_or.at(
                    sketch, codes[toxic_indices], np.uint64(1) << hashes % _SKETCH_BITS
                )
                columns[name] = sketch.view(np.int64)
            yield pa.record_batch(columns)

    schema = ", ".join(
        ["term string", *(f"{n} long" for n in ("toxic", "clean", *_SKETCH_COLUMNS))]
    )
    return _aggregate_by_term(map_batches(labelled, count_partition, schema))


def _count_stems(word_counts: DataFrame) -> DataFrame:
    stems = [
        when(length("term") >= n, concat(left("term", lit(n)), lit(STEM_MARKER)))
        for n in STEM_LENGTHS
    ]
    rare_words = word_counts.filter(
        col("toxic") + col("clean") <= _RARE_WORD_DOC_THRESHOLD
    )
    return _aggregate_by_term(
        rare_words.withColumn("term", explode(array_compact(array(*stems))))
    )


def _aggregate_by_term(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return counts.groupBy("term").agg(
        *sums, *[bit_or(name).alias(name) for name in _SKETCH_COLUMNS]
    )


def _term_weight(
    toxic_share: float, prior: float, left_out: int | None = None
) -> Column:
    """Compute a term's weight, given ``toxic_share``, the toxic base rate of an ordinary term.

    Duplicates of a toxic text would inflate the weights of all its words, so the toxic count is
    limited by the number of distinct texts and neighbouring words. For a stem, the first text
    counts once and each additional text counts for up to ``_FORMS_PER_TEXT`` word forms. If
    ``left_out`` is set, one text with that label is excluded (leave-one-out).
    """
    n_texts, *n_neighbours = (
        least("toxic", _estimate_cardinality(sketch_col))
        for sketch_col in _SKETCH_COLUMNS
    )
    effective_count = least(*n_neighbours, _FORMS_PER_TEXT * (n_texts - 1) + 1)
    if left_out == 1:
        count_per_text = greatest(try_divide(effective_count, n_texts), lit(1))
        effective_count = least(
            effective_count - count_per_text, _FORMS_PER_TEXT * (n_texts - 2) + 1
        )
    n_toxic = greatest(effective_count, lit(0))
    n_clean = greatest(col("clean") - int(left_out == 0), lit(0))
    precision = max(_ABUSIVE_PRECISION, (1 + toxic_share) / 2)
    log_odds = (
        math.log(prior)
        + n_toxic * math.log(precision / toxic_share)
        + n_clean * math.log((1 - precision) / (1 - toxic_share))
    )
    return (n_toxic + 0.5) / (n_toxic + n_clean + 1) / (1 + exp(-log_odds))


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate a sketch's distinct count by linear counting; null if the sketch is saturated."""
    return -_SKETCH_BITS * log(1 - bit_count(sketch_col) / _SKETCH_BITS)


def _tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words (runs of letters) in ``texts`` and their row indices."""
    characters = CharacterBatch.of(texts)
    starts, ends = characters.runs(_letter_table()(characters.points) == 1)
    rows = owners(np.searchsorted(starts, characters.offsets))
    return characters.strings(starts, ends).dictionary_encode(), rows


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | codes)
    return np.divmod(pairs[find_run_starts(pairs)], 1 << 32)


@cache
def _letter_table() -> CharacterTable:
    return CharacterTable(str.isalpha)
