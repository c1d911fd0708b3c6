"""Credential detection rules and labelled training data for learning credential formats."""

import random
import re
import string
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    regexp_extract_all,
    regexp_substr,
    struct,
)

from ebbline.sources.tables import literal_table

# Label for long tokens that are not credentials.
ORDINARY = "ordinary"


class Rule(NamedTuple):
    """Detects matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


# These patterns behave identically in Java and in Python with re.ASCII.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Match tokens of at least 16 characters, and their path or name segments of at least that length.
CANDIDATE_PATTERN = r"(?<![\w+/-])[\w+/-][\w+/.-]{14,}[\w+/-]={0,2}"
CANDIDATE_PART_PATTERNS = (r"[\w.-]{16,}", r"[\w-]{16,}")

# Random tokens nearly always have a letter right after a digit; words, names and numbers rarely do.
_RANDOM_TOKEN_PATTERN = "[0-9][A-Za-z]"

_ALPHABETS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "letters": string.ascii_letters,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "url": string.ascii_letters + string.digits + "-_",
}

# Published formats of common tokens: literal text with {alphabet:length} for the random parts.
COMMON_FORMATS = {
    "aws_key_id": "AKIA{base32:16}",
    "aws_session_key_id": "ASIA{base32:16}",
    "github_token": "ghp_{base62:36}",
    "gitlab_token": "glpat-{url:20}",
    "google_api_key": "AIza{url:35}",
    "hugging_face_token": "hf_{letters:34}",
    "npm_token": "npm_{base62:36}",
    "sendgrid_key": "SG.{url:22}.{url:43}",
    "shopify_token": "shpat_{hex:32}",
    "slack_bot_token": "xoxb-{digits:12}-{digits:13}-{base62:24}",
    "stripe_key": "sk_live_{base62:24}",
}


def generate_synthetic_credentials(
    spark: SparkSession,
    formats: Mapping[str, str] = COMMON_FORMATS,
    samples_per_format: int = 500,
) -> DataFrame:
    """Generate rows with a ``label`` and a random ``value`` for formats that lack real samples."""
    rng = random.Random(0)

    def fill_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    rows = [
        (label, re.sub(r"\{(\w+):(\d+)}", fill_placeholder, template))
        for label, template in formats.items()
        for _ in range(samples_per_format)
    ]
    return literal_table(spark, rows, "label string, value string")


def extract_labelled_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``label`` and ``value`` of corpus tokens that can be labelled without a model.

    Rule matches are labelled with the rule's kind if they look random, which excludes variable
    names. Candidates that do not look random are labelled ``ORDINARY``. Null texts yield no tokens.
    """

    def extract_matches(label: str, pattern: str, group: int) -> Column:
        matches = regexp_extract_all("text", lit(pattern), group)
        return struct(lit(label).alias("label"), matches.alias("found"))

    rule_matches = [
        extract_matches(rule.kind, rule.pattern, rule.group) for rule in RULES
    ]
    matches_by_label = docs.select(
        inline(array(*rule_matches, extract_matches(ORDINARY, CANDIDATE_PATTERN, 0)))
    )
    tokens = matches_by_label.select("label", explode("found").alias("token"))
    values = tokens.select(
        "label", regexp_substr("token", lit(CANDIDATE_PATTERN)).alias("value")
    )
    return values.filter(
        col("value").rlike(_RANDOM_TOKEN_PATTERN) != (col("label") == ORDINARY)
    )
