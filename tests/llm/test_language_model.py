"""Tests for the hierarchical Pitman-Yor language model."""

import math
import random
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ebbline.llm.crowd_seating import TableWeights
from ebbline.llm.language_model import PitmanYor, score_documents
from ebbline.llm.queries import language_model_scores
from ebbline.llm.seating import RestaurantParams
from tests.llm.texts import random_text, words_of

END_TOKEN = " "
FAST_PITMAN_YOR = PitmanYor(burn_in=0, samples=1)


def seatings(customers: int) -> list[list[int]]:
    """Return the table sizes of every Chinese restaurant process seating of labeled customers."""
    if customers == 0:
        return [[]]
    return [
        [*sizes[:i], sum(sizes[i : i + 1]) + 1, *sizes[i + 1 :]]
        for sizes in seatings(customers - 1)
        for i in range(len(sizes) + 1)
    ]


def test_gibbs_sampler_matches_exact_posterior():
    restaurant = RestaurantParams(0.6, 1.5)
    customers = np.array([4, 3])
    base_probs = np.array([0.5, 0.2])
    posterior = Counter()
    for first in seatings(4):
        for second in seatings(3):
            new_table_weight = math.prod(
                1.5 + 0.6 * n for n in range(len(first) + len(second))
            )
            existing_table_weight = math.prod(
                n - 0.6 for size in first + second for n in range(1, size)
            )
            base_weight = 0.5 ** len(first) * 0.2 ** len(second)
            posterior[len(first), len(second)] += (
                new_table_weight * existing_table_weight * base_weight
            )
    rng, num_chains = np.random.default_rng(0), 40_000
    tables = np.ones((num_chains, 2), int)
    for _ in range(10):
        new_table_weights = np.outer(
            restaurant.draw_parent_mass(tables.sum(axis=1), rng), base_probs
        )
        samples = restaurant.draw_tables(
            np.tile(customers, num_chains), new_table_weights.ravel(), rng
        )
        tables = samples.reshape(-1, 2)
    visits = Counter(map(tuple, tables.tolist()))
    for counts, weight in posterior.items():
        assert visits[counts] / num_chains == pytest.approx(
            weight / posterior.total(), abs=0.01
        )


@cache
def log_stirling_numbers(customers: int, discount: float) -> np.ndarray:
    """Compute log generalized Stirling numbers for 1 to `customers` tables by recurrence."""
    log_weights = np.zeros(1)
    for seated in range(1, customers):
        log_existing_table = log_weights + np.log(
            seated - discount * np.arange(1, seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_weights)
        )
    return log_weights


@pytest.mark.parametrize("appeal", [0.05, 0.5, 2.0, 40.0, 900.0, 1e6])
@pytest.mark.parametrize(
    ("customers", "discount"), [(513, 0.85), (5_000, 0.85), (2_000, 0.3)]
)
def test_table_sampling_matches_exact_distribution_for_large_counts(
    customers, discount, appeal
):
    log_weights = log_stirling_numbers(customers, discount) + np.arange(
        customers
    ) * np.log(appeal)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    support = np.flatnonzero(exact_pmf > 1e-6)
    weights = TableWeights(np.array([customers], float), np.array([appeal]), discount)
    assert (
        np.ptp(weights.log_of(support, np.zeros_like(support)) - log_weights[support])
        < 1e-6
    )

    num_draws = 5_000
    restaurant = RestaurantParams(discount, 1.0)
    counts_and_weights = np.full(num_draws, customers), np.full(num_draws, appeal)
    tables = restaurant.draw_tables(*counts_and_weights, np.random.default_rng(0))
    empirical_pmf = np.bincount(tables - 1, minlength=customers) / num_draws
    assert np.abs(np.cumsum(empirical_pmf - exact_pmf)).max() < 2 / math.sqrt(num_draws)


def test_table_sampling_scales_to_a_trillion_customers():
    counts_and_weights = np.full(2_000, 10**12), np.repeat([1e-300, 850.0], 1_000)
    tables = RestaurantParams(0.85, 1.0).draw_tables(
        *counts_and_weights, np.random.default_rng(0)
    )
    # One table holds nearly all customers; the number of other tables is asymptotically Poisson.
    assert set(tables[:1_000]) == {1}
    assert (tables[1_000:].mean(), tables[1_000:].std()) == pytest.approx(
        (1001, 31.6), abs=4
    )


def test_scores_match_closed_form_without_repeated_training_tokens(corpus):
    model = PitmanYor(
        RestaurantParams(0.5, 1.0), RestaurantParams(0.5, 1.0), burn_in=0, samples=2
    )
    docs = corpus([(0, "A b"), (1, "a\nB"), (2, "c"), (3, None), (None, ""), (2, "c")])
    scores = score_documents(docs, col("doc_id") == 0, model).collect()
    unknown_prob = (1 + 0.5 * 3) / 4 / 4
    known_prob = 0.5 / 4 + unknown_prob
    bigram_prob = (0.5 + 1.5 * known_prob) / 2
    expected = {
        0: bigram_prob**3,
        1: bigram_prob**3,
        2: 0.75 * unknown_prob * known_prob,
        3: 0.75 * known_prob,
    }
    assert len(scores) == 6
    for row in scores:
        assert 10**row.score == pytest.approx(
            expected.get(row.doc_id, expected[3]), rel=1e-5
        )
        assert (row.held_out, row.train_tokens) == (row.doc_id != 0, 3)


def test_scores_match_a_valid_seating_with_repeated_training_tokens(corpus):
    model = PitmanYor(
        RestaurantParams(0.6, 1.5), RestaurantParams(0.4, 2.0), burn_in=0, samples=1
    )
    texts = ["a a a a b a b", "b a a", "c a b"]
    bigrams = [list(pairwise([END_TOKEN, *text.split(), END_TOKEN])) for text in texts]
    customers = Counter(bigrams[0])

    def compute_scores(
        tables: Counter, parent_counts: Counter, parent_tables: Counter
    ) -> list[float]:
        def compute_bigram_prob(context: str, word: str) -> float:
            base_mass = (2.0 + 0.4 * parent_tables.total()) / (len(parent_counts) + 1)
            parent_prob = (
                parent_counts[word] - 0.4 * parent_tables[word] + base_mass
            ) / (2 + parent_counts.total())
            context_bigrams = [pair for pair in customers if pair[0] == context]
            backoff = (1.5 + 0.6 * sum(map(tables.get, context_bigrams))) * parent_prob
            discounted_count = customers[context, word] - 0.6 * tables[context, word]
            return (discounted_count + backoff) / (
                1.5 + sum(map(customers.get, context_bigrams))
            )

        return [
            sum(math.log10(compute_bigram_prob(*pair)) for pair in pairs)
            for pairs in bigrams
        ]

    def enumerate_table_counts(customer_counts: Counter) -> list[Counter]:
        choices = product(*(range(1, count + 1) for count in customer_counts.values()))
        return [Counter(dict(zip(customer_counts, counts))) for counts in choices]

    valid_scores = []
    for tables in enumerate_table_counts(customers):
        parent_counts = Counter(word for _, word in tables.elements())
        valid_scores += [
            compute_scores(tables, parent_counts, parents)
            for parents in enumerate_table_counts(parent_counts)
        ]
    scores_df = score_documents(
        corpus(list(enumerate(texts))), col("doc_id") == 0, model
    )
    assert (
        pytest.approx([row.score for row in sorted(scores_df.collect())], rel=1e-5)
        in valid_scores
    )


def test_probabilities_of_all_texts_sum_to_one(corpus):
    train_rows = [
        (n, " ".join(random.Random(n).choices("aaabbc", k=n % 9))) for n in range(60)
    ]
    words = "abc?"
    probes = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    docs = corpus([*train_rows, *enumerate(probes, start=100)])
    model = PitmanYor(burn_in=0, samples=2)
    scores = score_documents(
        docs, col("doc_id") < 100, model, task_tokens=100
    ).collect()
    probs = {probes[row.doc_id - 100]: 10**row.score for row in scores if row.held_out}
    # Appending a word multiplies a text's probability by a factor that depends on its last word.
    transitions = np.array(
        [[probs[f"{last} {new}"] / probs[last] for new in words] for last in words]
    )
    series_sums = np.linalg.solve(np.eye(len(words)) - transitions, np.ones(len(words)))
    total = probs[""] + np.dot([probs[word] for word in words], series_sums)
    assert total == pytest.approx(1, abs=1e-5)


def test_sharded_and_unsharded_models_learn_word_order_consistently(corpus):
    cycle = "a b c d e f g".split()
    train_rows = [(n, " ".join((cycle * 6)[n % 7 :])) for n in range(30)]
    docs = corpus(
        [*train_rows, (100, " ".join(cycle * 3)), (101, " ".join(cycle[::-1] * 3))]
    )
    model = PitmanYor(burn_in=1, samples=1)
    unsharded, sharded = (
        {
            row.doc_id: row
            for row in score_documents(
                docs, col("doc_id") < 100, model, task_tokens
            ).collect()
        }
        for task_tokens in (10_000, 200)
    )
    assert sharded[100].base_score == pytest.approx(sharded[101].base_score)
    assert sharded[100].perplexity < 2 and sharded[101].perplexity > 20
    for doc_id, row in unsharded.items():
        assert sharded[doc_id][:6] == pytest.approx(row[:6])
        assert sharded[doc_id].score == pytest.approx(row.score, rel=0.15)


def test_sample_data_baseline_matches_brute_force_and_model_outperforms_it(
    spark, sample_dir, sample_texts
):
    tokens = {
        n: [*words_of(text, lower=True), END_TOKEN] for n, text in sample_texts.items()
    }
    held_out = {n for n in tokens if zlib.crc32(str(n).encode()) % 5 == 1}
    counts = Counter(token for n in tokens.keys() - held_out for token in tokens[n])
    total = counts.total()
    scores = language_model_scores(spark, sample_dir).collect()
    assert len(scores) == len(tokens)
    for row in scores:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        baseline = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(baseline, rel=1e-12)
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_all_tokens_are_unknown_without_training_documents(corpus):
    row = score_documents(
        corpus([(1, random_text(1, 50_000))]), lit(False), FAST_PITMAN_YOR
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        50_001,
        0,
        0,
        0,
    )
    assert row.perplexity == pytest.approx(1)


def test_empty_corpus_returns_no_rows(corpus):
    assert score_documents(corpus([]), lit(True), FAST_PITMAN_YOR).isEmpty()
