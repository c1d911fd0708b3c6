"""Context-aware toxicity scoring with fuzzy lexicon matching.

The lexicon combines a seed list with toxic words and stems learned from labelled texts. Each hit
has a strength, which is reduced for misspellings, strongly reduced in quotations or reported
speech, and increased when directed at someone. A text's log odds sum each term's weight times the
L2 norm of its hit strengths, so repeating a term contributes less than adding a different one.

Scores depend only on the text. Null or empty text has no hits and therefore gets the lowest score.
Every row is scored regardless of its id. Without usable labels, only the seed list is used.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.llm.expressions import bind, null_to_empty
from ebbline.llm.fuzzy_lexicon import SUFFIX_WILDCARD, FuzzyLexicon
from ebbline.llm.learning import (
    clean_labels,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from ebbline.llm.tables import store
from ebbline.llm.words import chunk_ranges

# Common English insults. Pass a more complete list in production.
SEED_TERMS = (
    "asshole",
    "bastard",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)

MAX_TRAINING_ROWS = 20_000
FULL_VOTE_CHARS = 3_000

_REPORTING_WORDS = frozenset(
    {"called", "quote", "quoted", "said", "says", "term", "word", "wrote"}
)
_SECOND_PERSON_WORDS = frozenset({"you", "your", "yours", "yourself"})

# A straight quote can only open before a word and close after one. Otherwise, a context window
# that starts inside a quotation would match the gap before the next one as quoted text.
_QUOTATION_PATTERN = re.compile(
    r'(?<![\w.!?])"(?=[^\s,.;])[^"\n]*(?<=\S)"(?!\w)|“(?=\S)[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»'
)
_CONTEXT_WORDS = 4
_CONTEXT_CHARS = 160
_BLOCKQUOTE_LOOKBACK_CHARS = 2_000
_QUOTED_STRENGTH = 0.25
_AIMED_STRENGTH = 1.25
_STRENGTH_PER_EDIT = 0.85

# Obfuscation rarely changes the first letter, whereas many benign words differ from a term there.
_INITIAL_MISMATCH_STRENGTH = 0.7

_STEM_LENGTHS = (4, 5, 6, 7)

# Two occurrences of a word are treated as duplicates if this much surrounding context matches.
_SURROUNDING_WORDS = (-2, -1, 1, 2)
_SURROUNDING_CHARS = 12

# Minimum toxic document count, precision and log-likelihood ratio for a learned term.
_FEWEST_TOXIC_TEXTS = 3
_LOWEST_PRECISION = 0.5
_LOWEST_EVIDENCE = 6.0

# For prior weights, a term with this log-likelihood ratio is treated as being as certain as a seed.
_EVIDENCE_SATURATION = 20.0
_SEED_WEIGHT = 6.0
_PRIOR_BIAS = -4.0
_PENALTY = 0.5

_HIT_TYPE = pa.struct(
    {
        "term": pa.string(),
        "spelling": pa.string(),
        "start": pa.int32(),
        "edits": pa.int32(),
        "strength": pa.float64(),
    }
)
_SCORE_SCHEMA = (
    "score double, "
    "hits array<struct<term: string, spelling: string, start: int, edits: int, strength: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term ``weights`` and learned adjustments for fuzzy matches.

    A word matches the closest term, with ties broken by term order. ``ordinary_words`` are benign
    words excluded from fuzzy matching. ``trust`` scales the fuzzy matches of terms whose near
    misses also occur in non-toxic texts, keyed by term and whether the first letter differs.
    """

    weights: dict[str, float]
    bias: float
    trust: dict[tuple[str, bool], float]
    ordinary_words: frozenset[str]

    def verdict(self) -> Column:
        """Return a struct of ``score`` and ``hits`` computed from the ``text`` column."""

        @arrow_udf(_SCORE_SCHEMA)
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find_hits = self.hit_finder()
            for texts in batches:
                chunks = (texts[rows].to_pylist() for rows in chunk_ranges(texts))
                hits = [text_hits for chunk in chunks for text_hits in find_hits(chunk)]
                scores = sigmoid(
                    np.array([self._log_odds(text_hits) for text_hits in hits])
                )
                columns = [pa.array(scores), pa.array(hits, pa.list_(_HIT_TYPE))]
                yield pa.StructArray.from_arrays(columns, ["score", "hits"])

        return score_batches(null_to_empty("text"))

    def hit_finder(self) -> Callable[[Sequence[str]], list[list[dict]]]:
        """Return a function that finds the hits in each text, reusing its automaton across calls."""
        terms = list(self.weights)
        lexicon = FuzzyLexicon(terms)

        def find_hits(texts: Sequence[str]) -> list[list[dict]]:
            hits = [[] for _ in texts]
            for text_index, start, end, term_index, edits in lexicon.find(texts):
                term = terms[term_index]
                spelling = texts[text_index][start:end].lower()
                if edits and spelling in self.ordinary_words:
                    continue
                strength = context_strength(texts[text_index], start, end)
                if edits:
                    initial_mismatch = _has_initial_mismatch(term, spelling)
                    strength *= (
                        _STRENGTH_PER_EDIT**edits
                        * _INITIAL_MISMATCH_STRENGTH**initial_mismatch
                    )
                    strength *= self.trust.get((term, initial_mismatch), 1.0)
                hits[text_index].append(
                    dict(zip(_HIT_TYPE.names, (term, spelling, start, edits, strength)))
                )
            return hits

        return find_hits

    def _log_odds(self, hits: Sequence[dict]) -> float:
        squared_strengths = Counter()
        for hit in hits:
            squared_strengths[hit["term"]] += hit["strength"] ** 2
        return self.bias + sum(
            self.weights[term] * math.sqrt(total)
            for term, total in squared_strengths.items()
        )


def context_strength(text: str, start: int, end: int) -> float:
    """Return a hit's strength based on whether it is quoted, reported or directed at someone."""
    left = max(0, start - _CONTEXT_CHARS)
    right = end + _CONTEXT_CHARS
    quotations = _QUOTATION_PATTERN.finditer(text, left, right)
    if _is_in_blockquote(text, start) or any(
        q.start() < start < q.end() for q in quotations
    ):
        return _QUOTED_STRENGTH
    tokens_before = _context_tokens(
        text[left:start].rsplit(None, _CONTEXT_WORDS)[-_CONTEXT_WORDS:]
    )
    tokens_after = _context_tokens(
        text[end:right].split(None, _CONTEXT_WORDS)[:_CONTEXT_WORDS]
    )
    if _SECOND_PERSON_WORDS & (tokens_before | tokens_after):
        return _AIMED_STRENGTH
    return _QUOTED_STRENGTH if _REPORTING_WORDS & tokens_before else 1.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
    full_weight_chars: int = FULL_VOTE_CHARS,
) -> ToxicityModel:
    """Extend the seed list with all predictive terms in the labelled texts and fit the weights.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic) columns; up to ``max_rows`` are used.
    Content duplicated across texts counts once, while unique content counts in full. A long text is
    weak evidence for any one word, so texts over ``full_weight_chars`` are downweighted during
    term selection.
    """
    labelled_docs = sample_labelled_docs(docs, clean_labels(labels), max_rows)
    sample = store(_with_minhash_families(labelled_docs), "toxicity-sample")
    examples = sample.drop("text").toArrow().sort_by("example").to_pandas()
    base_rate = (examples["label"].sum() + 1) / (len(examples) + 2)
    learned_priors = _select_predictive_terms(
        _term_counts(sample, full_weight_chars), base_rate
    )
    merged_priors = learned_priors | dict.fromkeys(seed_terms, _SEED_WEIGHT)
    ranked_terms = sorted(
        merged_priors,
        key=lambda term: (SUFFIX_WILDCARD in term, -merged_priors[term], term),
    )
    priors = {term: merged_priors[term] for term in ranked_terms}

    hits = _collect_hits(sample, ToxicityModel(priors, _PRIOR_BIAS, {}, frozenset()))
    examples = _deduplicate_examples(examples, hits)
    hits = hits[hits["example"].isin(examples["example"])]
    benign_words, trust = _classify_misspellings(hits.dropna())
    hits = hits[~hits["misspelling"].isin(benign_words)]
    trust_factors = np.array([trust.get(trust_key, 1.0) for trust_key in hits["sort"]])
    norms = np.sqrt(
        (hits["square"] * trust_factors**2)
        .groupby([hits["term"], hits["example"]])
        .sum()
    )

    features = {term: (np.zeros(0, int), np.zeros(0)) for term in priors}
    for term, values in norms.groupby(level="term"):
        row_indices = np.searchsorted(
            examples["example"], values.index.get_level_values("example")
        )
        features[term] = row_indices, values.to_numpy()
    is_toxic = examples["label"].to_numpy()
    weights, bias = fit_logistic(
        list(features.values()), is_toxic, list(priors.values()), _PRIOR_BIAS, _PENALTY
    )
    return ToxicityModel(dict(zip(priors, weights.tolist())), bias, trust, benign_words)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the lexicon ``hits`` for every row."""
    return docs.select("doc_id", model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.where(model.verdict()["score"] < threshold)


def _is_in_blockquote(text: str, position: int) -> bool:
    """Check whether the line at ``position`` starts with ``>`` within the lookback limit."""
    line_start = (
        text.rfind("\n", max(0, position - _BLOCKQUOTE_LOOKBACK_CHARS), position) + 1
    )
    return position - line_start < _BLOCKQUOTE_LOOKBACK_CHARS and text.startswith(
        ">", line_start
    )


def _context_tokens(words: Sequence[str]) -> set[str]:
    return set(re.findall(r"\w+", " ".join(words).lower()))


def _has_initial_mismatch(term: str, spelling: str) -> bool:
    return spelling[0].isalpha() and spelling[0] != term[0]


def _with_minhash_families(sample: DataFrame) -> DataFrame:
    """Deduplicate by text and label, assigning an ``example`` id and a MinHash ``family``.

    The family is the minimum word-trigram hash, which similar texts are likely to share. It only
    serves as a blocking key for finding duplicated content; sharing one does not exclude a text.
    """

    def compute_minhash(words: Column) -> Column:
        def hash_trigram(word: Column, index: Column) -> Column:
            return xxhash64(word, get(words, index + 1), get(words, index + 2))

        return array_min(transform(words, hash_trigram))

    family = bind(split("text", r"\s+"), compute_minhash).alias("family")
    examples = sample.select(
        xxhash64("text", "label").alias("example"), "text", "label", family
    )
    return examples.dropDuplicates(["example"])


def _collect_hits(sample: DataFrame, prior_model: ToxicityModel) -> pd.DataFrame:
    """Collect summed squared strengths and context hashes per example, term and ``misspelling``."""
    context_start = greatest(col("start") - _SURROUNDING_CHARS, lit(1))
    context = substring("text", context_start, 3 * _SURROUNDING_CHARS)
    hits = (
        sample.select("example", "label", "text", inline(prior_model.verdict()["hits"]))
        .groupBy("example", "label", "term", when(col("edits") > 0, col("spelling")))
        .agg(F.sum(F.pow("strength", 2)), F.sum(F.hash(context)))
        .toDF("example", "label", "term", "misspelling", "square", "surroundings")
        .toArrow()
    )
    term_misspellings = zip(hits["term"].to_pylist(), hits["misspelling"].to_pylist())
    trust_keys = [
        word and (term, _has_initial_mismatch(term, word))
        for term, word in term_misspellings
    ]
    return hits.to_pandas().assign(sort=pd.Series(trust_keys, dtype=object))


def _deduplicate_examples(examples: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
    """Keep the first example per family, label and hit context digest, and all without hits."""
    digests = hits.groupby("example")["surroundings"].sum()
    with_digests = examples.assign(hits=examples["example"].map(digests))
    return examples[
        with_digests["hits"].isna()
        | ~with_digests.duplicated(["family", "label", "hits"])
    ]


def _classify_misspellings(
    hits: pd.DataFrame,
) -> tuple[frozenset[str], dict[tuple, float]]:
    """Return the benign words among fuzzy matches, and the rest's smoothed precision per trust key.

    One occurrence is not enough to classify a word as benign. Rare words from non-toxic texts
    therefore stay in the counts, as a proxy for benign words that are missing from the sample.
    """
    labels_by_spelling = hits.groupby("misspelling")["label"]
    nontoxic_counts = labels_by_spelling.size() - labels_by_spelling.sum()
    benign_words = frozenset(
        nontoxic_counts.index[
            (nontoxic_counts > 1) & (nontoxic_counts > labels_by_spelling.sum())
        ]
    )
    labels_by_key = hits[~hits["misspelling"].isin(benign_words)].groupby("sort")[
        "label"
    ]
    return (
        benign_words,
        ((labels_by_key.sum() + 0.5) / (labels_by_key.size() + 0.5)).to_dict(),
    )


def _select_predictive_terms(counts: DataFrame, base_rate: float) -> dict[str, float]:
    """Return prior weights for the words and stems significantly associated with toxic texts.

    Significance is the log-likelihood ratio (LLR) of a term's toxic rate against the base rate.
    """
    toxic_count = col("toxic").cast("double")
    doc_count = col("texts").cast("double")

    def compute_class_llr(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(
            observed * log(try_divide(observed, doc_count) / expected_rate)
        )

    llr = compute_class_llr(toxic_count, base_rate) + compute_class_llr(
        doc_count - toxic_count, 1 - base_rate
    )
    prior = (
        _SEED_WEIGHT
        * (toxic_count / doc_count) ** 2
        * least(llr / _EVIDENCE_SATURATION, lit(1.0))
    )
    is_mostly_toxic = toxic_count >= greatest(
        lit(_FEWEST_TOXIC_TEXTS), _LOWEST_PRECISION * doc_count
    )
    is_significant = (toxic_count > base_rate * doc_count) & (llr >= _LOWEST_EVIDENCE)
    return dict(
        counts.where(is_mostly_toxic & is_significant).select("term", prior).collect()
    )


def _effective_doc_counts(sample: DataFrame, full_weight_chars: int) -> DataFrame:
    """Estimate the number of independent texts containing each word, per family and label.

    This is the inverse of the probability that two texts share the word's context: 1 for exact
    duplicates, slightly more if a few contexts differ, and the text count if all are distinct.
    """

    def add_context_hashes(words: Column) -> Column:
        def add_context_hash(word: Column, index: Column) -> Column:
            context_hash = F.hash(
                *(get(words, index + offset) for offset in _SURROUNDING_WORDS)
            )
            return struct(word.alias("term"), context_hash.alias("around"))

        return transform(words, add_context_hash)

    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    doc_weight = least(full_weight_chars / (length("text") + 1), lit(1)).cast(
        "decimal(7, 6)"
    )
    group_cols = ["family", "label", "term"]
    context_weight = col("votes")
    effective_count = try_divide(
        F.pow(F.sum(context_weight), 2), F.sum(context_weight * col("texts"))
    )
    return (
        sample.repartition("family")
        .withColumn("vote", doc_weight)
        .select(
            "family",
            "label",
            "example",
            "vote",
            inline(bind(tokens, add_context_hashes)),
        )
        .groupBy(*group_cols, "example", "vote")
        .agg(F.min("around").alias("around"))
        .groupBy(*group_cols, "around")
        .agg(F.sum("vote").alias("votes"), count("*").alias("texts"))
        .groupBy(*group_cols)
        .agg(effective_count.cast("decimal(18, 6)").alias("vote"))
    )


def _term_counts(sample: DataFrame, full_weight_chars: int) -> DataFrame:
    """Return the total (``texts``) and ``toxic`` document frequencies of each word and stem.

    Stem counts sum over all their words except the most toxic, so one word cannot qualify a stem.
    """
    word_counts = (
        _effective_doc_counts(sample, full_weight_chars)
        .groupBy("term")
        .agg(
            F.sum(col("vote") * col("label")).alias("toxic"),
            F.sum("vote").alias("texts"),
        )
    )
    word_counts = store(word_counts, "toxicity-words")
    word = col("term")
    prefixes = [when(length(word) > n, word.substr(1, n)) for n in _STEM_LENGTHS]
    most_toxic = F.max(struct("toxic", "texts"))
    stem_counts = (
        word_counts.select(
            explode(array_compact(array(*prefixes))).alias("stem"), "toxic", "texts"
        )
        .groupBy(concat("stem", lit(SUFFIX_WILDCARD)))
        .agg(
            *(
                F.sum(count_col) - most_toxic[count_col]
                for count_col in ("toxic", "texts")
            )
        )
    )
    return word_counts.union(stem_counts)
