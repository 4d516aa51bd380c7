"""Generate labelled findings for a corpus that has not been manually reviewed.

Labels come from two sources. Heuristics label the clear positives and negatives in the corpus.
Synthetic credentials and hard negatives, injected into corpus passages, cover the formats it lacks.
"""

import base64
import random
import re
import string
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.character_network import Excerpt
from rooftally.llm.secret_candidates import find_spans
from rooftally.llm.secret_scan import LABELLED_SCHEMA, list_candidates
from rooftally.sources.tables import create_small_df

NUM_SYNTHETIC_LINES = 8000
# Maximum number of corpus passages to inject synthetic lines into, and their length in characters.
PASSAGES, PASSAGE_LENGTH = 2000, 160
# Words, numbers, dates and email addresses, optionally followed by a few digits or a full stop.
NON_SECRET_PATTERN = r"\A(?:[A-Z]*+[a-z\P{ASCII}]*+[-.]?){1,3}+(?:[0-9]{0,3}|[0-9]*@[\w.]+)\.?\z|\A[-+/.0-9]+\z"

ALPHANUMERIC = string.ascii_letters + string.digits
BASE32 = string.ascii_uppercase + "234567"
# Publicly documented API key prefixes of common services.
KEY_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- AIza ya29. hf_ npm_ SG."
).split()
SECRET_NAMES = (
    "password passwd pwd pass db_pass passphrase secret client_secret secret_key private_key key "
    "api_key apikey x-api-key access_key token auth auth_token credential signing_key session_key"
).split()
NON_SECRET_NAMES = (
    "name user host path file version id request_id date mode class color lang title url region "
    "timeout format license contact email level build encoding"
).split()
PLACEHOLDERS = (
    "changeme xxxxxxxxxxxx ******** ${TOKEN} YOUR_API_KEY os.environ[ required None"
).split()
TECHNICAL_TERMS = (
    "get set user account request handler service config file reader stream value index cache data "
    "table client server event manager default image report item build test main local string"
).split()
# Line templates, where `{}` is the placeholder for the name and `|` for the value.
ASSIGNMENT_TEMPLATES = ("{}=|", "{} = |", '{} = "|"', "{}: |", '"{}": "|",', "--{}='|'")
SECRET_TEMPLATES = (
    "Authorization: Bearer |",
    "Authorization: Basic |",
    "db://admin:|@host.example/",
)


def label_findings(
    docs: DataFrame, num_synthetic_lines: int = NUM_SYNTHETIC_LINES, seed: int = 0
) -> DataFrame:
    """Build findings labelled with `is_secret` for `train_secret_model` from the `text` of `docs`.

    All texts are scanned. Assigned credentials and access keys are positives, candidates matching
    `NON_SECRET_PATTERN` are negatives, and ambiguous cases are dropped. Null texts are ignored. An
    empty table yields only synthetic findings, with `TECHNICAL_TERMS` as the surrounding text.
    """
    is_credential = F.col("kind").isin("assign", "access")
    is_non_secret = F.col("candidate").rlike(NON_SECRET_PATTERN)
    label = F.when(is_credential != is_non_secret, is_credential).alias("is_secret")
    labelled = list_candidates(docs.select("text")).select(
        "kind", *Excerpt._fields, label
    )

    offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE_LENGTH, F.lit(1))
    )
    passage = F.substring("text", offset.cast("int") + 1, F.lit(PASSAGE_LENGTH)).alias(
        "passage"
    )
    sampled = (
        docs.select(passage).dropna().orderBy(F.xxhash64("passage")).limit(PASSAGES)
    )
    passages = [row.passage for row in sampled.collect()] or [" ".join(TECHNICAL_TERMS)]
    synthetic = generate_synthetic_findings(
        passages, num_synthetic_lines, random.Random(seed)
    )
    return labelled.dropna().union(
        create_small_df(docs.sparkSession, synthetic, LABELLED_SCHEMA)
    )


def generate_synthetic_findings(
    passages: list[str], num_lines: int, rng: random.Random
) -> Iterator[tuple]:
    """Inject synthetic values into `passages` and yield their matches as `LABELLED_SCHEMA` rows."""
    texts, injected_spans = [], []
    for _ in range(num_lines):
        is_secret = rng.random() < 0.5
        passage, (sep_before, sep_after) = rng.choice(passages), rng.choices(
            [" ", "\n", ". "], k=2
        )
        terms = _sample_terms(rng, passage)
        value, template = (
            _generate_credential(rng, terms)
            if is_secret
            else _generate_hard_negative(rng, terms)
        )
        prefix, suffix = template.split("|")
        insert_at = rng.randint(0, len(passage))
        before = (
            passage[:insert_at] + sep_before if rng.random() < 0.9 else ""
        ) + prefix
        after = suffix + (sep_after + passage[insert_at:] if rng.random() < 0.9 else "")
        texts.append(before + value + after)
        injected_spans.append((len(before), len(before) + len(value), is_secret))
    for row, span, excerpt in find_spans(pa.array(texts, pa.string())):
        start, end, is_secret = injected_spans[row]
        if span.start < end and start < span.end:
            yield span.kind, *excerpt, is_secret


def _sample_terms(rng: random.Random, passage: str) -> list[str]:
    """Sample a few technical terms or passage words for identifiers, abbreviating some of them."""
    passage_words = re.findall(r"\b[a-z]{3,10}\b", passage) or TECHNICAL_TERMS
    words = (
        rng.choice(rng.choice([TECHNICAL_TERMS, passage_words]))
        for _ in range(rng.randint(2, 5))
    )
    return [word[: rng.choice([3, None, None])] for word in words]


def _generate_credential(rng: random.Random, terms: list[str]) -> tuple[str, str]:
    """Return a synthetic secret and a line template with `|` marking its position."""
    assignment = _generate_assignment(rng, SECRET_NAMES)
    if rng.random() < 0.25:
        # Only the preceding context distinguishes a human-chosen password from an ordinary word.
        stem = rng.choice(
            [terms[0].title() + terms[1], _random_string(rng, ALPHANUMERIC, 5, 12)]
        )
        parts = [
            stem,
            _random_string(rng, string.digits, 1, 4),
            _random_string(rng, "!#$%*?^~", 0, 2),
        ]
        return "".join(rng.sample(parts, 3)), rng.choice(
            [assignment] * 4 + [SECRET_TEMPLATES[-1]]
        )
    generators: list[Callable[[], str]] = [
        lambda: _random_string(rng, ALPHANUMERIC, 20, 48),
        lambda: _random_string(rng, string.ascii_lowercase + string.digits, 24, 40),
        lambda: rng.choice(KEY_PREFIXES) + _random_string(rng, ALPHANUMERIC, 20, 48),
        lambda: rng.choice(KEY_PREFIXES)
        + _random_string(rng, ALPHANUMERIC + "_-", 20, 48),
        lambda: rng.choice(["AKIA", "ASIA"]) + _random_string(rng, BASE32, 16, 16),
        lambda: base64.b64encode(rng.randbytes(rng.randint(16, 48))).decode(),
        lambda: "eyJ"
        + ".".join(_random_string(rng, ALPHANUMERIC + "_-", 16, 40) for _ in range(3)),
    ]
    return rng.choice(generators)(), rng.choice(
        [assignment, assignment, "|", rng.choice(SECRET_TEMPLATES)]
    )


def _generate_hard_negative(rng: random.Random, terms: list[str]) -> tuple[str, str]:
    """Return a non-secret value that looks like a candidate, and its line template."""
    if rng.random() < 0.12:
        return rng.choice(PLACEHOLDERS), _generate_assignment(rng, SECRET_NAMES)
    number = _random_string(rng, string.digits, 1, 4)
    variants = [
        rng.choice([term, term, term.title(), term.upper(), term + number])
        for term in terms
    ]
    version = ".".join(_random_string(rng, string.digits, 1, 2) for _ in range(3))
    generators: list[Callable[[], str]] = [
        lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        lambda: terms[0]
        + "".join(map(str.title, terms[1:]))
        + rng.choice(["", number]),
        lambda: "".join(map(str.title, terms)),
        lambda: "_".join(terms).upper() + rng.choice(["", f"_{number}"]),
        lambda: rng.choice(["", "/"])
        + "/".join(variants)
        + rng.choice(["", "/", ".json", ".md"]),
        lambda: rng.choice("/-_").join(variants),
        lambda: f"{'-'.join(terms)}-{version}",
        lambda: f"{terms[0]}_{number}_{terms[1]}" + rng.choice(["", ".csv", ".png"]),
        lambda: f"{terms[0]}.{terms[1]}{number}@mail.example",
        lambda: f"20{rng.randint(10, 39)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T12:00Z",
        lambda: f"{terms[0].upper()}-{version}-or-later",
        lambda: _random_string(rng, string.digits, 6, 19),
        lambda: rng.choice([str.lower, str.title, str.upper])("".join(terms[:2])),
    ]
    return rng.choice(generators)(), rng.choice(
        [_generate_assignment(rng, NON_SECRET_NAMES), "|"]
    )


def _generate_assignment(rng: random.Random, names: list[str]) -> str:
    name = rng.choice(["", "", f"{rng.choice(TECHNICAL_TERMS)}_"]) + rng.choice(names)
    return rng.choice(ASSIGNMENT_TEMPLATES).format(
        rng.choice([str.lower, str.upper, str.title])(name)
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
