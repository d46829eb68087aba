"""Detect and redact credentials, using a random forest to filter out false positives.

A broad regex extracts candidates. Features include length, character-class transitions, dictionary coverage, the
document path and the surrounding words. The forest is trained with Spark ML and compiled to one SQL expression, so
a scan is a single projection with no shuffle or Python UDF.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.expressions import regex_alternation, interleave, let, running_totals

REDACTED = "[SECRET]"
CONTEXT_CHARS = 48

# Keywords that indicate a credential or a harmless identifier, respectively.
SECRET_WORDS = "auth basic bearer credential credentials key pass passphrase passwd password pwd secret token".split()
HARMLESS_WORDS = "build checksum commit digest etag file hash id integrity md5 name revision sha sha256 version".split()

CANDIDATE_PATTERN = "|".join(
    [
        # The body of a private key.
        r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[\w+/=\s]{16,}+",
        # A long token containing a digit or a non-leading uppercase letter.
        r"(?<![\p{L}\w+/-])(?=[\w+/-]{16})(?=[0-9]|.[a-z_+/-]*+[0-9A-Z])[\w+/-]++(?:\.[\w-]{8,}+){0,2}+"
        r"(?:==?+(?![\w\"'])|(?![=\p{L}]|[!#$%*^]++\w))",
        # After an equals sign, a colon or a quote: a quoted value, the password in a URL, or an unquoted value.
        r"(?<=[=:\"'])(?:(?<=[=:>]\s{0,2}[\"'])[^\s\"']{8,}+(?=[\"'])"
        r"|(?<=://[^\s:/@]{0,40}:)[^\s/@]{6,}+(?=@)|(?<=\w=)[^\s\"'&;,=]{8,}+)",
        # An unquoted value containing a digit, assigned to a credential key in YAML or INI syntax.
        rf"(?<=[=:] )(?<=(?i:{regex_alternation(SECRET_WORDS)}) ?[=:] )(?=[^\s\d]*+\d)[^\s\"',;]{{8,}}+",
    ]
)

# Token prefixes used by well-known services.
TOKEN_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Path substrings that suggest dummy credentials or real ones, respectively.
SAMPLE_PATH_WORDS = "doc example fixture lock mock readme sample test".split()
CONFIG_PATH_WORDS = ".env config credential deploy prod secret settings".split()

# Words commonly used in identifiers and placeholders.
DICTIONARY = """
access account admin api application base buffer build cache change class client code config connection content
context controller core create data database default demo development dummy enter error event example factory fake
field file format function get group handler header here host http index input insert item key list load local login
manager message method model module name none null number object output page password path placeholder private
project provider public query read redacted replace request resource response result sample secret server service
session set source state string system table test text this time token type update user util value version view
with write your
""".split()

_CHAR_CLASS_TRANSLATION = (
    string.ascii_lowercase + string.ascii_uppercase + string.digits,
    "a" * 26 + "A" * 26 + "0" * 10,
)


@dataclass(frozen=True)
class SecretForest:
    """A fitted random forest compiled to SQL over `x`, the `candidate_features` array computed with `dictionary`."""

    sql: str
    dictionary: Sequence[str]


def candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str] = DICTIONARY,
) -> Column:
    """Build a candidate's numeric feature array from its value, surrounding text and document path."""
    before, after, path = (
        F.coalesce(text, F.lit("")) for text in (before, after, path)
    )
    before, after = F.lower(F.right(before, F.lit(CONTEXT_CHARS))), F.lower(
        F.left(after, F.lit(CONTEXT_CHARS))
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    features = [
        length,
        F.regexp_count(
            F.translate(value, *_CHAR_CLASS_TRANSLATION), F.lit("a+|A+|0+|[^aA0]+")
        )
        / length,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(64)),
        *(
            match_ratio(value, pattern)
            for pattern in (
                "[0-9]",
                "[A-Z]",
                "[^A-Za-z0-9]",
                "[0-9A-Fa-f]",
                "[AEIOUaeiou]",
            )
        ),
        value.rlike(f"^{regex_alternation(TOKEN_PREFIXES)}"),
        match_ratio(F.lower(value), regex_alternation(dictionary)),
        F.lower(path).rlike(regex_alternation(SAMPLE_PATH_WORDS)),
        F.lower(path).rlike(regex_alternation(CONFIG_PATH_WORDS)),
        before.rlike(rf"{regex_alternation(SECRET_WORDS)}(?: is)?\W*\z")
        | (before.endswith(":") & after.startswith("@")),
        before.rlike(rf"(?<![a-z]){regex_alternation(HARMLESS_WORDS)}\W*\z"),
        before.rlike(r"[=:]\s*[\"']?\z"),
        after.rlike(r"^\W*(?:dummy|example|fake|placeholder)\b"),
    ]
    return F.array(*[feature.cast("double") for feature in features])


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 50_000,
    num_trees: int = 24,
    max_depth: int = 9,
    seed: int = 0,
) -> SecretForest:
    """Fit a random forest on up to `max_findings` labelled `findings` (value, before, after, path, is_secret).

    Findings are deduplicated, rows with a null value or label are dropped, and null context is treated as empty.
    With no training data nothing is known to be harmless, so the forest classifies every candidate as a secret.
    """
    columns = ["value", "before", "after", "path"]
    labelled = (
        findings.select(*columns, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    sample = labelled.orderBy(F.xxhash64(*columns, F.lit(seed)), "is_secret").limit(
        max_findings
    )
    if sample.isEmpty():
        return SecretForest("1D", dictionary)
    features = array_to_vector(candidate_features(*map(F.col, columns), dictionary))
    examples = sample.select(
        features.alias("features"), F.col("is_secret").cast("double").alias("label")
    ).cache()
    # On 0/1 labels, regression trees split like classification trees and their leaves hold probabilities.
    forest = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    try:
        model = forest.fit(examples)
    finally:
        examples.unpersist()
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return SecretForest(f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}", dictionary)


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return all rows of `documents` with each secret in `text` replaced by `REDACTED`.

    Adds or overwrites a `findings` column listing all candidates in order: `start` and `end` (character offsets in
    the original text), `score`, and `is_secret` (score >= `threshold`). Other columns are preserved. Null and empty
    texts are unchanged and have no findings, a null path is treated as empty, and rows are scored independently.
    """
    values, gaps = F.col("values"), F.col("gaps")
    candidates = documents.select(
        F.struct("*").alias("document"),
        (F.col(path) if isinstance(path, str) else path).cast("string").alias("path"),
        F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(CANDIDATE_PATTERN), 0
        ).alias("values"),
    ).withColumn(
        "gaps", F.when(F.size(values) > 0, F.split("document.text", CANDIDATE_PATTERN))
    )

    def extract_features(value: Column, index: Column) -> Column:
        return candidate_features(
            value, gaps[index], gaps[index + 1], F.col("path"), forest.dictionary
        )

    scored = candidates.withColumn("features", F.transform(values, extract_features))
    scored = scored.withColumn(
        "scores", F.expr(f"transform(features, x -> {forest.sql})")
    )

    def build_findings(ends: Column) -> Column:
        return F.transform(
            "scores",
            lambda score, index: F.struct(
                (ends[index] - F.length(values[index])).alias("start"),
                ends[index].alias("end"),
                score.alias("score"),
                (score >= threshold).alias("is_secret"),
            ),
        )

    ends = running_totals(
        F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
    )
    redacted = F.zip_with(
        values,
        "scores",
        lambda value, score: F.when(score >= threshold, REDACTED).otherwise(value),
    )
    document = F.col("document").withField(
        "text", F.coalesce(interleave(gaps, redacted), "document.text")
    )
    return scored.select(
        F.inline(F.array(document.withField("findings", let(ends, build_findings))))
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a Spark ML tree's debug string to nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
