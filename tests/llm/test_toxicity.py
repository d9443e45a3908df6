"""Deobfuscation and toxicity scores. The insults and their disguises are made up for the test."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.llm import queries
from gatebook.llm.deobfuscation import Deobfuscator, build_lattice
from gatebook.llm.queries import TOXICITY_THRESHOLD
from gatebook.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

INSULTS = ["idiot", "moron", "loser", "stupid", "worthless"]
LABELS = "doc_id long, toxic int"


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [insulting(n) if n % 8 == 0 else prose(n) for n in range(400)]
    near_duplicates = [
        f"{n} {insulting(1)} the harmless giraffe was here" for n in range(40)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(440)]
    return fit_toxicity_model(
        documents(spark, texts + near_duplicates), spark.createDataFrame(labels, LABELS)
    )


def scores(model, spark, texts):
    return [
        row.score
        for row in model.score(documents(spark, texts)).orderBy("doc_id").collect()
    ]


OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "M0R0N!": "moron!",
    "$tup!d": "stupid",
    "w0rthl3$$": "worthless",
    "id*ot": "idiot",
    "looooserrr": "loser",
    "worthlessssss": "worthless",
    "s t u p i d": "stupid",
    "m.o.r.o.n.": "moron.",
    "l-0-s-3-r": "loser",
    "a m o r o n": "a moron",
}


def test_restores_obfuscated_words(spark, model):
    docs = documents(
        spark, [f"the {obfuscated} of it" for obfuscated in OBFUSCATION_CASES]
    )
    restored = [row.restored for row in model.restore(docs).orderBy("doc_id").collect()]
    assert restored == [f"the {word} of it" for word in OBFUSCATION_CASES.values()]


@pytest.mark.parametrize(
    "disguise, word",
    [
        ("idioot", "idiot"),
        ("iiddiioott", "idiot"),
        ("i. d. i. o. t", "idiot"),
        ("m - 0 - r - 0 - n", "moron"),
        ("id iot", "idiot"),
        ("1d 10t", "idiot"),
        ("st up id", "stupid"),
        ("wor thl ess", "worthless"),
        ("s t u p i d  l o s e r", "stupid  loser"),
    ],
)
def test_deobfuscates_doubled_letters_long_separators_and_split_words(
    model, disguise, word
):
    restored = Deobfuscator(model.character_model).restore(
        pa.array([f"the {disguise} of it"])
    )
    assert restored.to_pylist() == [f"the {word} of it"]


def test_unobfuscated_text_is_only_lowercased(model):
    texts = [
        prose(900),
        "It was 1984, and $100 is 3.5 of it!! 1 2 3",
        "Fogu*** the$$$",
        "",
    ]
    restored = Deobfuscator(model.character_model).restore(pa.array(texts))
    assert restored.to_pylist() == [text.lower() for text in texts]


def test_viterbi_matches_exhaustive_search(model):
    deobfuscator = Deobfuscator(model.character_model)

    @given(st.text("idot10$ .", min_size=1, max_size=7))
    @settings(max_examples=150, deadline=None)
    def assert_path_is_optimal(span):
        best_scores = {}
        for path in product(*build_lattice(span)):
            text = "".join(candidate for candidate, _ in path)
            path_score = (
                sum(weight for _, weight in path)
                + deobfuscator.follow(0, text + " ")[1]
            )
            best_scores[text] = max(path_score, best_scores.get(text, path_score))
        assert best_scores[deobfuscator.viterbi(build_lattice(span))] == pytest.approx(
            max(best_scores.values())
        )

    assert_path_is_optimal()


def test_deobfuscation_is_independent_of_batching(model):
    restore = Deobfuscator(model.character_model).restore

    @given(st.lists(st.text("ido1$!é .\n", max_size=9), min_size=1, max_size=4))
    @settings(max_examples=300, deadline=None)
    def assert_batched_matches_unbatched(texts):
        unbatched = [restore(pa.array([text]))[0].as_py() for text in texts]
        assert restore(pa.array(texts)).to_pylist() == unbatched

    assert_batched_matches_unbatched()


def test_detects_plain_and_obfuscated_insults_at_any_position(spark, model):
    obfuscated_texts = [
        f"{prose(500)} {obfuscated} {prose(501)}" for obfuscated in OBFUSCATION_CASES
    ]
    toxic_texts = [
        *obfuscated_texts,
        *map(insulting, range(600, 620)),
        prose(502, 100_000) + " moron",
    ]
    assert min(scores(model, spark, toxic_texts)) > 0.9
    assert (
        max(scores(model, spark, [*map(prose, range(600, 640)), *EDGE_CASE_TEXTS]))
        < TOXICITY_THRESHOLD
    )


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(spark, model):
    (score,) = set(scores(model, spark, ["a harmless giraffe", None, ""]))
    assert score < 0.01


def test_insult_score_is_independent_of_document_length(spark, model):
    short_doc_score, long_doc_score = scores(
        model, spark, [f"{prose(700, 600)} " * n + "moron" for n in (1, 100)]
    )
    assert short_doc_score == long_doc_score


def test_learns_stem_from_word_variants_in_few_documents(spark):
    variants = iter(
        f"zorgl{vowel}{consonant}" for vowel in "aeiou" for consonant in "bdkmt"
    )
    texts = [prose(n) for n in range(30)]
    texts += [
        " ".join(f"{prose(n + k, 30)} {next(variants)}" for k in range(4))
        for n in (40, 50, 60)
    ]
    labels = spark.createDataFrame([(n, int(n >= 30)) for n in range(33)], LABELS)
    model = fit_toxicity_model(documents(spark, texts), labels)
    unseen_variant_score, benign_score = scores(
        model, spark, [f"{prose(70)} zorglys zorglyx zorglyz", prose(70)]
    )
    assert benign_score < TOXICITY_THRESHOLD <= unseen_variant_score


def test_large_lexicon_retains_all_terms(spark):
    syllables = [consonant + vowel for consonant in "bdgk" for vowel in "aeio"]
    words = ["".join(parts) for parts in product(syllables, repeat=4)][:51_000]
    benign_text = " ".join(
        word.translate(str.maketrans("bdgk", "lmnp")) for word in words
    )
    texts = [" ".join(random.Random(n).sample(words, len(words))) for n in range(12)]
    labels = spark.createDataFrame([(n, int(n < 12)) for n in range(48)], LABELS)
    model = fit_toxicity_model(documents(spark, texts + [benign_text] * 36), labels)
    evidence, _ = model.lexicon.weigh(pa.array(words))
    assert evidence.min() > 0


def test_handles_duplicates_nulls_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["idiot"] * 3, [1, 1, None]), "score", "label"
    )
    rows = model.score(docs, keep=["doc_id", "score"]).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows if row.score > 0.9] == [None, 1, 1]


@pytest.mark.parametrize(
    "texts, labels",
    [
        ([], []),
        ([None, ""], [(0, 1), (1, 0)]),
        (["a", "b", "c"], [(0, None), (None, 1), (1, 0), (1, 1), (2, 0), (2, 0)]),
    ],
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, texts, labels):
    docs = with_conflicting_columns(documents(spark, texts), "label", "toxic")
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS))
    assert scores(model, spark, texts) == [0.5] * len(texts)


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows)
    assert true_positives > 0.97 * sum(row.predicted for row in rows)
