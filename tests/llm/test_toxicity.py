"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import math
import random
from functools import cache
from itertools import product

import pytest

from ebbline.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from ebbline.llm.queries import toxicity_scores
from ebbline.llm.toxicity import (
    ToxicityModel,
    context_strength,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import random_words, random_text

LABELS_SCHEMA = "doc_id bigint, label int"


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def test_automaton_matches_reference_edit_distance():
    terms = [
        "aé",
        "aéaéa",
        "aéaéé",
        "éaaaéa",
        "aaéaéaaéé",
        "aéaéaéaéaé",
        "ééa*",
        "aéaéa*",
    ]
    words = [
        "".join(letters) for n in range(1, 14) for letters in product("aé", repeat=n)
    ]
    words += [f"{word[:3]}x{word[4:]}" for word in words[:2000]] + ["ééa" + "x" * 500]
    best_matches = {}
    for (i, word), (j, term) in product(enumerate(words), enumerate(terms)):
        edits = (
            int(not word.startswith(term[:-1])) if "*" in term else distance(word, term)
        )
        if edits <= allowed_edits(term):
            best_matches[i] = min((edits, j), best_matches.get(i, (edits, j)))
    expected = {
        (i, 2, 2 + len(words[i]), j, edits) for i, (edits, j) in best_matches.items()
    }
    assert (
        set(FuzzyLexicon(terms).find([f"😀 {word.upper()}!" for word in words]))
        == expected
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("an idoit", [("idoit", 1)]),
        ("a diiot", [("diiot", 1)]),
        (
            "1diot 5tupid tupid xidiot",
            [("1diot", 1), ("5tupid", 1), ("tupid", 1), ("xidiot", 1)],
        ),
        ("$tupid @sshole", [("$tupid", 0), ("@sshole", 0)]),
        ("$tup!d @idiot s*tupid", [("$tup!d", 0), ("idiot", 0), ("s*tupid", 1)]),
        ("stup!d a$$hole!", [("stup!d", 0), ("a$$hole", 0)]),
        ("st*pid b@$t*rd", [("st*pid", 1), ("b@$t*rd", 1)]),
        ("idiot!idiot **stupid**", [("idiot", 0), ("idiot", 0), ("stupid", 0)]),
        ("stup! d, st**id, a$$$hole, me@home 2*3", []),
        ("!@$", []),
    ],
)
def test_matches_terms_with_transpositions_and_symbol_substitutions(text, expected):
    matches = FuzzyLexicon(["asshole", "bastard", "idiot", "stupid"]).find(
        ["id!", text, "ot"]
    )
    assert [
        (text[match.start : match.end], match.edits) for match in matches
    ] == expected


@pytest.mark.parametrize(
    ("text", "is_quoted"),
    [
        (f'"{"calm " * 60}end." Shut up, idiot. Then "fine" again.', False),
        (f'"{"calm " * 60}end", no, idiot, "fine" again.', False),
        ('A 5" nail, idiot, not a 6" one.', False),
        ('First "fine", then ("idiot!") and "more".', True),
        ("Dort stand „idiot“.", True),
        (f"Hello.\n> {'calm ' * 60}idiot", True),
        ("> Hello.\nidiot", False),
        (f"{'a > b ' * 60}idiot", False),
    ],
    ids=lambda value: str(value)[-24:],
)
def test_downweights_terms_only_inside_quotations(text, is_quoted):
    start = text.index("idiot")
    assert (context_strength(text, start, start + len("idiot")) < 1) == is_quoted


def test_seed_lexicon_flags_misspellings_but_not_quotations_without_labels(
    corpus, frame
):
    expected = {
        "What an IDIOT!": True,
        "you utter idi0t": True,
        "what a 1diot": True,
        "How $tupid.": True,
        "Glass holds boron.": False,
        "he is an imbecille": True,
        'The sign read "idiot" in red.': False,
        "> only an idiot would\nThat was unkind.": False,
        "The word idiot is from Greek.": False,
        "I said you idiot": True,
        f"{random_text(1, 40_000)} moron": True,
        "A calm text.": False,
        "": False,
        None: False,
    }
    texts = list(expected)
    model = fit_toxicity(corpus([]), frame(LABELS_SCHEMA))
    scores = score_toxicity(corpus(list(enumerate(texts))), model).collect()
    assert {texts[row.doc_id]: row.score >= 0.5 for row in scores} == expected
    assert score_toxicity(corpus([]), model).isEmpty()

    docs = corpus(
        [
            (None, "moron"),
            (None, "fine"),
            (1, "fine"),
            (1, "fine"),
            (1, "moron"),
            (2, None),
        ]
    )
    assert drop_toxic(docs, model).collect() == [
        row for row in docs.collect() if row.text != "moron"
    ]


def test_scores_match_reference_implementation(corpus):
    weights = {"grumpkin": 3.0, "snarlwort": 2.0}
    rng = random.Random(0)

    def generate_misspelling() -> str:
        letters = rng.choice(list(weights))
        return "".join(
            rng.choices([c, "", "z", c + "z"], [20, 1, 1, 1])[0] for c in letters
        )

    def reference_score(words: list[str]) -> float:
        log_odds = -4
        for term, weight in weights.items():
            matches = [
                word for word in words if distance(word, term) <= 1 + (len(term) > 8)
            ]
            strengths = [
                0.85 ** distance(w, term) * (1 if w[0] == term[0] else 0.7)
                for w in matches
            ]
            log_odds += weight * math.hypot(*strengths)
        return 1 / (1 + math.exp(-log_odds))

    texts = [[generate_misspelling() for _ in range(n % 5)] for n in range(300)]
    docs = corpus(list(enumerate(map(" ".join, texts))))
    scores = score_toxicity(
        docs, ToxicityModel(weights, -4.0, {}, frozenset())
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_learns_new_terms_and_benign_near_matches_from_labels(corpus, frame):
    rows = [
        (n, f"{random_text(n, 8)} {'grumpkin' if n % 5 == 0 else 'idiom'}")
        for n in range(100)
    ]
    dirty_labels = [(None, 1), (1, None), (2, 7), (3, 0), (4, 1)]
    labels = frame(
        LABELS_SCHEMA, *((n, int(n % 5 == 0)) for n in range(100)), *dirty_labels
    )
    model = fit_toxicity(corpus([*rows, rows[0], (6, None)]), labels)
    texts = ["Grumpkin!", "a grmpkin", "an idiom", "an idiot"]
    scores = score_toxicity(corpus(list(enumerate(texts))), model).collect()
    assert [row.score >= 0.5 for row in scores] == [True, True, False, True]


def test_learns_all_predictive_terms_regardless_of_count_or_length(corpus, frame):
    terms = [f"t{n}x" for n in range(1_500)] + ["long" * 20]
    rows = [
        (n, f" {random_text(n, 1)} ".join(terms[n % 100 :: 100])) for n in range(800)
    ]
    rows += [(n, random_text(n, 5)) for n in range(800, 8_000)]
    model = fit_toxicity(
        corpus(rows), frame(LABELS_SCHEMA, *((n, int(n < 800)) for n, _ in rows))
    )
    assert model.weights.keys() >= set(terms)


def test_duplicate_passages_count_once_and_do_not_mask_toxic_terms(corpus, frame):
    footer = random_text(1_000, 300)
    duplicated_words = random_words(1_001, 300)
    rows = [
        (n, f"{random_text(n, 24)} {'grumpkin' * (n % 5 == 0)} {footer}")
        for n in range(300)
    ]
    rows += [(n, " ".join([*duplicated_words, f"copy{n}"])) for n in range(300, 500, 5)]
    model = fit_toxicity(
        corpus(rows), frame(LABELS_SCHEMA, *((n, int(n % 5 == 0)) for n, _ in rows))
    )
    assert not model.weights.keys() & set(duplicated_words[:-2])
    assert score_toxicity(corpus([(1, "a grumpkin")]), model).first().score > 0.9


def test_classifies_held_out_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    positive_rate = predictions.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01
