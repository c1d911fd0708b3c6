"""Detect and redact personal data (PII) using only Spark built-in functions.

A regular expression finds the leftmost non-overlapping candidate spans of each kind. A validator,
such as a checksum or entropy check, accepts or rejects each span, and nearby context words raise
or lower its score.

Spans of different kinds may overlap. Offsets are zero-based, in code points, and end-exclusive.

Each row is processed on its own, regardless of its id. Null and empty texts have no spans. The
patterns never backtrack over a long run, so runtime is linear in text length, not quadratic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    format_string,
    get,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from ebbline.llm.expressions import bind, extract_spans, null_to_empty, cumulative_sums

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2

# Context words suggesting that a nearby number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)

# Access keys and tokens with a documented provider prefix.
_PREFIXED_TOKEN_PATTERN = (
    r"(?<![\w-])(?:AIza|AKIA|ASIA|gh[oprsu]_|glpat-|[rs]k_live_|xox[abp]-)[\w-]{16,}+"
)

# Tokens below this entropy, in bits per character, are treated as placeholders such as "xxxx".
_MIN_ENTROPY = 3.0

# Delimits matches. Existing occurrences in the text are replaced with another control character.
_FENCE, _FENCE_STAND_IN = "\x00", "\x01"


def passes_luhn(digits: Column) -> Column:
    """Validate a payment card number with the Luhn checksum."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN with the mod-97 checksum, mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = split(concat(substr(iban, lit(5)), left(iban, lit(4))), "")
    values = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(values, lit(0), update_remainder) == 1


def entropy(token: Column) -> Column:
    """Compute the Shannon entropy of a non-empty string, in bits per character."""

    def add_term(bits: Column, char: Column) -> Column:
        probability = 1 - length(replace(token, char)) / length(token)
        return bits - probability * log2(probability)

    return aggregate(array_distinct(split(token, "")), lit(0.0), add_term)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return lit(True)


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    digits = _extract_digits(match)
    return when(length(digits).between(12, 19), passes_luhn(digits))


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_bank_account(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike(r"^(000|666|9)|-00-|-0000$")


def _has_min_entropy(match: Column) -> Column:
    return entropy(match) >= _MIN_ENTROPY


def _is_unprefixed_secret(match: Column) -> Column:
    """Detect random tokens by digit and case transitions that are rare in words and identifiers."""
    n_transitions = regexp_count(match, lit("[0-9][A-Za-z]|[a-z][A-Z](?![a-z]{2})"))
    return when(
        (n_transitions >= 2) & ~match.rlike(_PREFIXED_TOKEN_PATTERN),
        _has_min_entropy(match),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``score`` is the base score of a valid match, before context adjustments. ``needs`` is a
    substring that every match contains, so the regex is skipped for texts without it.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    needs: str = ""


# These score high enough to be reported even with negative context words nearby.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.9,
        ("contact", "e-mail", "email", "mail", "mailto", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        0.7,
        ("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        _is_card_number,
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.7,
        ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        needs="+",
    ),
)

# A valid checksum is sufficient for an IBAN. SSNs and local phone numbers need a supporting word.
FURTHER_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_bank_account,
        0.8,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.3,
        ("social security", "ssn", "taxpayer"),
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![+(0-9].)(?<![0-9][ .-].)"
        r"[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _is_phone_number,
        0.3,
        ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)

_SECRET_CONTEXT_WORDS = (
    "apikey",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "secret",
    "token",
)

# Prefixed tokens are reported in any context. Others may be hashes, so they need a supporting word.
SECRET_RECOGNIZERS = (
    Recognizer(
        "secret", _PREFIXED_TOKEN_PATTERN, _has_min_entropy, 0.8, _SECRET_CONTEXT_WORDS
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
        _is_unprefixed_secret,
        0.4,
        _SECRET_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (*CORE_RECOGNIZERS, *FURTHER_RECOGNIZERS, *SECRET_RECOGNIZERS)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and its detected ``spans`` of personal data.

    Each span has a ``kind``, ``start``, ``end`` and ``score``. Spans are sorted by start offset,
    then by recognizer order.
    """
    return docs.select("doc_id", _detect_spans(recognizers, min_score).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each detected span in ``text`` with a tag for its kind, such as ``<EMAIL>``.

    Overlapping spans are fully redacted and produce one tag each. Null text stays null.
    """

    def make_gap(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def redact(spans: Column) -> Column:
        # With ends sorted independently, the nth end precedes the next start only at a real gap.
        gap_starts = array_prepend(array_sort(spans["end"]), 0)
        gap_ends = array_append(spans["start"], length("text"))
        gaps = zip_with(gap_starts, gap_ends, make_gap)
        tags = transform(spans, lambda span: format_string("<%s>", upper(span["kind"])))
        parts = zip_with(
            extract_spans(col("text"), gaps), tags, lambda a, b: concat_ws("", a, b)
        )
        return when(size(spans) > 0, array_join(parts, "")).otherwise(col("text"))

    return docs.withColumn("text", bind(_detect_spans(recognizers, min_score), redact))


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    def run_recognizers(text: Column) -> Column:
        spans = [
            _find_valid_spans(text, recognizer, i)
            for i, recognizer in enumerate(recognizers)
        ]
        return flatten(array_compact(array(*spans)))

    text = replace(null_to_empty("text"), lit(_FENCE), lit(_FENCE_STAND_IN))
    accepted = F.filter(
        bind(text, run_recognizers), lambda span: span["score"] >= min_score
    )
    fields = ("kind", "start", "end", "score")
    return transform(
        sort_array(accepted),
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )


def _find_valid_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return an array of a recognizer's valid spans, with nulls for gaps and invalid matches.

    Wrapping matches in a delimiter and splitting on it yields alternating gaps and matches, whose
    cumulative lengths give the span offsets.
    """

    def to_spans(parts: Column, ends: Column) -> Column:
        def to_span(part: Column, i: Column) -> Column:
            span = struct(
                get(ends, i - 1).alias("start"),
                lit(rank).alias("rank"),
                get(ends, i).alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_with_context(
                    recognizer, get(parts, i - 1), get(parts, i + 1)
                ).alias("score"),
            )
            return when(i % 2 == 1, when(recognizer.is_valid(part), span))

        return transform(parts, to_span)

    def locate_spans(parts: Column) -> Column:
        lengths = transform(parts, lambda part: length(part))
        return when(
            size(parts) > 1,
            bind(cumulative_sums(lengths), lambda e: to_spans(parts, e)),
        )

    delimited = regexp_replace(text, recognizer.pattern, f"{_FENCE}$0{_FENCE}")
    return when(
        text.contains(recognizer.needs), bind(split(delimited, _FENCE), locate_spans)
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    width = lit(_CONTEXT_CHARS)
    context = concat_ws(" ", substr(before, -width), substr(after, lit(1), width))

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iu)(\b|_)({'|'.join(words)})(\b|_)").cast("int")

    adjustment = _CONTEXT_BOOST * contains_any(
        recognizer.supporting_words
    ) - _CONTEXT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 2)
