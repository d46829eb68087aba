"""Synthetic labelled findings for training a secret scanner until a team has triaged enough real ones."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.expressions import case_when, choose_by_hash
from matchmart.llm.secrets import (
    DICTIONARY,
    HARMLESS_WORDS,
    SECRET_WORDS,
    TOKEN_PREFIXES,
)

HEX = "0123456789abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"
# Letters weighted by their approximate frequency in European languages.
LETTERS = "aaaabccddeeeeeefghhhiiiijkllmnnnnoooopqrrrsssttttuuvwxyz"

# Templates for the text preceding a value; %s is the key or variable name.
ASSIGNMENTS = (
    '%s = "',
    "%s = '",
    "%s=",
    '"%s": "',
    "%s: ",
    "export APP_%s=",
    'db_%s = "',
    "the %s is ",
    "%s ",
)
# Key names that do not indicate whether the value is a secret.
NEUTRAL_WORDS = (
    "code",
    "item",
    "label",
    "list",
    "q",
    "ref",
    "sku",
    "slug",
    "tag",
    "type",
)
PROSE = ("", "and then ", "see also ", "as it was.\n", "of the ", "| ", "it said: ")
ENDINGS = ('"', "'\n", '",\n', "\n", " and so on", ". The", "")

CONFIG_PATHS = (".env", "config/settings.py", "deploy/production.yaml")
SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/fixtures/client.py",
    "package-lock.json",
)
PLAIN_PATHS = ("", "web", "forum/thread", "src/client.py", "notes.txt")


@dataclass(frozen=True)
class FindingTemplate:
    """Template for a value of `least` to `most` parts, assigned to a key from `names` or embedded in prose."""

    is_secret: bool
    parts: Sequence[str]
    least: int
    most: int
    names: Sequence[str] = ()
    prefixes: Sequence[str] = ("",)
    contexts: Sequence[str] = ()
    endings: Sequence[str] = ENDINGS


FINDING_TEMPLATES = (
    FindingTemplate(True, HEX, 24, 64, SECRET_WORDS),
    FindingTemplate(True, HEX.upper(), 24, 64, SECRET_WORDS),
    FindingTemplate(True, BASE62, 16, 48, SECRET_WORDS),
    FindingTemplate(True, BASE64, 32, 88, SECRET_WORDS),
    FindingTemplate(True, BASE62 + "!#$%*^", 8, 20, SECRET_WORDS),
    FindingTemplate(
        True,
        BASE62,
        8,
        24,
        contexts=("postgres://app:", "https://deploy:", "redis://:"),
        endings=("@host/data",),
    ),
    FindingTemplate(True, BASE64, 64, 400, contexts=("PRIVATE KEY-----\n",)),
    FindingTemplate(True, BASE62, 20, 120, prefixes=TOKEN_PREFIXES),
    FindingTemplate(True, BASE62, 20, 60, SECRET_WORDS, TOKEN_PREFIXES),
    FindingTemplate(
        True,
        BASE32,
        16,
        16,
        prefixes=TOKEN_PREFIXES[:2],
        contexts=(*PROSE, 'access_key_id = "', "KEY_ID="),
    ),
    FindingTemplate(True, BASE62, 32, 64),
    # Digests, identifiers and numbers.
    FindingTemplate(False, HEX, 16, 64, HARMLESS_WORDS),
    FindingTemplate(False, HEX, 16, 64),
    FindingTemplate(False, HEX.upper(), 16, 64),
    FindingTemplate(False, HEX + "--", 36, 36),
    FindingTemplate(False, BASE64, 20, 88, HARMLESS_WORDS),
    FindingTemplate(False, string.digits, 16, 24),
    FindingTemplate(False, string.digits + "--..", 8, 24, HARMLESS_WORDS),
    FindingTemplate(False, string.digits + "--", 16, 24),
    FindingTemplate(False, BASE62, 8, 15, NEUTRAL_WORDS),
    # Placeholders.
    FindingTemplate(False, [f"{word}_" for word in DICTIONARY], 2, 4, SECRET_WORDS),
    FindingTemplate(
        False,
        [f"{word.upper()}_" for word in DICTIONARY],
        2,
        4,
        SECRET_WORDS,
        ("", "<", "${"),
    ),
    FindingTemplate(False, "x", 8, 40, SECRET_WORDS, ("", "", *TOKEN_PREFIXES)),
    # Code identifiers, paths and long words.
    FindingTemplate(False, [*map(str.title, DICTIONARY), *string.digits], 3, 7),
    FindingTemplate(
        False,
        [word + sep for word in DICTIONARY[::3] for sep in ("/", "-", "2/")],
        3,
        8,
    ),
    FindingTemplate(
        False,
        [word + sep for word in DICTIONARY[::3] for sep in (".", "2.", "()")],
        2,
        3,
        SECRET_WORDS,
    ),
    FindingTemplate(False, LETTERS, 8, 30, HARMLESS_WORDS),
    FindingTemplate(False, LETTERS + "T1", 16, 36),
    FindingTemplate(False, LETTERS.upper(), 16, 36),
)


def generate_starter_findings(
    spark: SparkSession, rows_per_template: int = 150, seed: int = 0
) -> DataFrame:
    """Generate `rows_per_template` findings (value, before, after, path, is_secret) for each of `FINDING_TEMPLATES`."""
    template_index = F.col("id") % len(FINDING_TEMPLATES)
    finding = case_when(
        (template_index == i, _generate_finding(template, F.col("lot")))
        for i, template in enumerate(FINDING_TEMPLATES)
    )
    row_seeds = spark.range(
        rows_per_template * len(FINDING_TEMPLATES), numPartitions=1
    ).withColumn("lot", F.xxhash64("id", F.lit(seed)))
    return row_seeds.select(F.inline(F.array(finding)))


def _generate_finding(template: FindingTemplate, row_seed: Column) -> Column:
    def choose(choices: Sequence[str], salt: str) -> Column:
        return choose_by_hash(choices, row_seed, F.lit(salt))

    num_parts = (
        F.pmod(row_seed, F.lit(template.most - template.least + 1)) + template.least
    )
    parts = F.transform(
        F.sequence(F.lit(1), num_parts),
        lambda index: choose_by_hash(template.parts, row_seed, index),
    )
    context = choose(
        template.contexts or (ASSIGNMENTS if template.names else PROSE), "context"
    )
    likely_paths = CONFIG_PATHS if template.is_secret else SAMPLE_PATHS
    return F.struct(
        F.concat(choose(template.prefixes, "prefix"), F.array_join(parts, "")).alias(
            "value"
        ),
        F.replace(context, F.lit("%s"), choose(template.names or ("",), "name")).alias(
            "before"
        ),
        choose(template.endings, "ending").alias("after"),
        choose(
            (*PLAIN_PATHS, *PLAIN_PATHS, *CONFIG_PATHS, *SAMPLE_PATHS, *likely_paths),
            "path",
        ).alias("path"),
        F.lit(template.is_secret).alias("is_secret"),
    )
