"""Pseudonymize personal data with synthetic values of the same kind, so that the text still reads naturally.

Each surrogate is derived from a hash of a secret key and the entity, and preserves its script, gender and format.
All mentions of an entity map to the same surrogate across the corpus, regardless of formatting. A candidate that
collides with another surrogate or a real entity is regenerated, so the mapping stays one-to-one.
"""

import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.entities import (
    COUNTRY_CODE_PATTERN,
    GIVEN_NAMES,
    NamePools,
    normalize_mention,
    classify_mention,
    mention_pattern,
)
from matchmart.llm.expressions import (
    case_when,
    interleave,
    let,
    choose_by_hash,
    running_totals,
    string_array_literal,
)
from matchmart.operators.reshape import evaluate_once, record, union_all
from matchmart.storage.scratch import materialize

# Pairs of character class and replacement alphabet. The first matching class is used.
REPLACEMENT_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ýœ]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHan}", "安北川东光海华江金林明南平山天文西阳永中"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
HEX_DIGITS = "0123456789abcdef"
# Digits that are valid at the start of the first two groups of both phone and social security numbers.
LEADING_DIGITS = "234578"

# Suffixes preserved in the surrogate: gendered surname endings and top-level domains.
GENDER_SUFFIX_PATTERN = (
    "(?<=..)(?:[оеё]ва?|ина?|ская|ский|ου|ος|ης|ας|ová|ova|ska|ski)$"
)
TOP_LEVEL_DOMAIN_PATTERN = r"\.[^.]+$"

# After a collision, an entity gets DRAWS_PER_PASS candidates in each retry pass. Candidates grow longer starting at
# FIRST_WIDENED_PASS, because a short format can run out of unused values.
DRAWS_PER_PASS = 8
FIRST_WIDENED_PASS = 3
MAX_PASSES = 32


def replace_personal_data(
    documents: DataFrame, secret_key: str, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Return all rows of `documents` with the personal data in `text` replaced by surrogates.

    Covers names in Latin, Cyrillic and Greek script, email and IP addresses, and phone, card, bank account and
    social security numbers. Adds or overwrites a `surrogates` column listing each replacement's `kind` and its
    `start` and `end` character offsets in the new text. Other columns pass through without being scanned. Null and
    empty texts are unchanged, and duplicate rows get identical results. Only documents with a mention are shuffled.
    """
    text = F.col("document.text")
    pattern = F.col("pattern")
    nested = documents.select(F.struct("*").alias("document"))
    with_pattern = nested.select(
        "document", evaluate_once({"pattern": mention_pattern(text, given_names)})
    )
    has_mention = F.coalesce(F.regexp_like(text, pattern), F.lit(False))
    matched = materialize(
        with_pattern.filter(has_mention).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("document").withField("text", F.lit("")).alias("document"),
            F.split(text, pattern).alias("gaps"),
            F.regexp_extract_all(text, pattern, 0).alias("mentions"),
        )
    )

    mention, kind = F.col("mention"), F.col("kind")
    mentions = matched.select("row", F.posexplode("mentions").alias("place", "mention"))
    mentions = mentions.withColumn(
        "kind", classify_mention(mention, given_names)
    ).withColumn("entity", normalize_mention(mention, kind))
    surrogates = assign_surrogates(
        mentions.select("kind", "entity"), secret_key, given_names
    )
    replacement = F.struct(
        "place",
        "kind",
        _apply_mention_format(mention, kind, F.col("surrogate")).alias("text"),
    )
    sorted_replacements = F.array_sort(F.collect_list(replacement)).alias("inserts")
    replacements = (
        mentions.join(surrogates, ["kind", "entity"])
        .groupBy("row")
        .agg(sorted_replacements)
    )

    rewritten = F.col("document").withField(
        "text", interleave(F.col("gaps"), F.col("inserts.text"))
    )
    changed = matched.join(replacements, "row").select(
        F.inline(F.array(rewritten.withField("surrogates", _replacement_spans())))
    )
    unchanged = F.col("document").withField(
        "surrogates", F.array().cast(changed.schema["surrogates"].dataType)
    )
    return changed.union(
        with_pattern.filter(~has_mention).select(F.inline(F.array(unchanged)))
    )


def assign_surrogates(
    entities: DataFrame, secret_key: str, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and `entity`. Access to this table allows re-identification.

    There are too few given names to sample at random. Instead, each pool (one script and gender) is sorted by a keyed
    hash and each name maps to the next, forming a cyclic permutation.
    """
    entities = materialize(entities.distinct())
    is_given_name = F.col("kind") == "given_name"
    name_map = _build_name_permutation(secret_key, given_names)
    next_name = F.map_from_arrays(
        string_array_literal(name_map), string_array_literal(name_map.values())
    )[F.col("entity")]
    assigned = [entities.filter(is_given_name).withColumn("surrogate", next_name)]
    unassigned = entities.filter(~is_given_name)
    for pass_index in count():
        if unassigned.isEmpty():
            return materialize(union_all(assigned))
        if pass_index == MAX_PASSES:
            raise RuntimeError(
                "the corpus holds too many entities of one kind to give each a free surrogate"
            )
        reserved = union_all(
            [entities.withColumnRenamed("entity", "surrogate"), *assigned]
        )
        assigned.append(
            materialize(
                _run_assignment_pass(unassigned, reserved, secret_key, pass_index)
            )
        )
        unassigned = materialize(
            unassigned.join(assigned[-1], ["kind", "entity"], "left_anti")
        )


def _run_assignment_pass(
    unassigned: DataFrame, reserved: DataFrame, secret_key: str, pass_index: int
) -> DataFrame:
    """Assign each entity its first available candidate, resolving collisions in favor of the entity that sorts first."""
    draws = unassigned.withColumn(
        "draw",
        F.explode(F.sequence(F.lit(1), F.lit(DRAWS_PER_PASS if pass_index else 1))),
    )
    seed = F.sha2(
        F.concat_ws(
            "\0",
            F.lit(_hmac_digest(secret_key, f"pass {pass_index}")),
            "kind",
            "entity",
            "draw",
        ),
        256,
    )
    extra_length = max(pass_index - FIRST_WIDENED_PASS + 1, 0)
    surrogate = let(
        seed,
        lambda bound_seed: _generate_surrogate(
            F.col("kind"), F.col("entity"), bound_seed, extra_length
        ),
    )
    candidates = draws.select("*", evaluate_once({"surrogate": surrogate}))
    available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
    first_available = available.groupBy("kind", "entity").agg(
        F.min_by("surrogate", "draw").alias("surrogate")
    )
    return first_available.groupBy("kind", "surrogate").agg(
        F.min("entity").alias("entity")
    )


def _generate_surrogate(
    kind: Column, entity: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a pseudorandom value in the entity's format, with `extra_length` additional characters."""

    def replace_char(char: Column, index: Column) -> Column:
        return case_when(
            (char.rlike(pattern), choose_by_hash(alphabet, seed, index))
            for pattern, alphabet in REPLACEMENT_ALPHABETS
        ).otherwise(char)

    def randomize(text: Column) -> Column:
        padded = F.concat(
            F.repeat(F.regexp_extract(text, r"[\p{L}\p{N}]", 0), extra_length), text
        )
        return F.array_join(F.transform(_split_characters(padded), replace_char), "")

    def randomize_except_suffix(suffix_pattern: str) -> Column:
        return F.concat(
            randomize(F.regexp_replace(entity, suffix_pattern, "")),
            F.regexp_extract(entity, suffix_pattern, 0),
        )

    def replace_octet(octet: Column, index: Column) -> Column:
        low, high = (
            F.get(F.lit(bounds), F.length(octet) - 1)
            for bounds in ([0, 10, 100], [10, 100, 256])
        )
        low, high = (F.lit(0), F.lit(256)) if extra_length else (low, high)
        return (low + F.pmod(F.xxhash64(seed, index), high - low)).cast("string")

    def replace_hex_digit(char: Column, index: Column) -> Column:
        return F.when((index == 0) | (char == ":"), char).otherwise(
            choose_by_hash(HEX_DIGITS, seed, index)
        )

    def replace_leading_digit(char: Column, index: Column) -> Column:
        return F.when(
            index.isin(0, 3), choose_by_hash(LEADING_DIGITS, seed, index)
        ).otherwise(char)

    # Preserve the card's network digit and the IBAN's country code. Recompute the check digits for both.
    card = F.concat(F.left(entity, F.lit(1)), randomize(F.substr(entity, F.lit(3))))
    country = F.left(entity, F.lit(2))
    account = randomize(F.substr(entity, F.lit(5)))
    ipv6 = F.lit(":".join(["2000"] * 8)) if extra_length else entity
    return (
        F.when(
            kind == "ip",
            F.array_join(F.transform(F.split(entity, r"\."), replace_octet), "."),
        )
        .when(
            kind == "ipv6",
            F.array_join(F.transform(_split_characters(ipv6), replace_hex_digit), ""),
        )
        .when(
            kind == "iban",
            let(
                account,
                lambda bban: F.concat(country, _iban_check_digits(country, bban), bban),
            ),
        )
        .when(
            kind == "card",
            let(card, lambda digits: F.concat(digits, _luhn_check_digit(digits))),
        )
        .when(kind == "email", randomize_except_suffix(TOP_LEVEL_DOMAIN_PATTERN))
        .when(kind == "surname", randomize_except_suffix(GENDER_SUFFIX_PATTERN))
        .otherwise(
            F.array_join(
                F.transform(
                    _split_characters(randomize(entity)), replace_leading_digit
                ),
                "",
            )
        )
    )


def _apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's digit grouping or capitalization."""
    separators = F.split(F.regexp_replace(mention, COUNTRY_CODE_PATTERN, ""), r"\d")
    formatted_number = F.concat(
        F.regexp_extract(mention, COUNTRY_CODE_PATTERN, 0),
        interleave(separators, _split_characters(surrogate)),
    )
    cased_chars = F.zip_with(
        _split_characters(mention),
        _split_characters(surrogate),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind.isin("card", "ssn", "phone"), formatted_number)
        .when(
            kind == "iban",
            interleave(F.split(mention, r"\w"), _split_characters(F.upper(surrogate))),
        )
        .when(mention == F.lower(mention), surrogate)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.array_join(cased_chars, ""))
    )


def _replacement_spans() -> Column:
    """Compute the span of each replacement in the text formed by interleaving `gaps` and `inserts`."""
    lengths = F.transform(
        "inserts",
        lambda replacement, index: F.length(F.col("gaps")[index])
        + F.length(replacement["text"]),
    )
    return F.zip_with(
        "inserts",
        running_totals(lengths),
        lambda replacement, end: record(
            {
                "kind": replacement["kind"],
                "start": end - F.length(replacement["text"]),
                "end": end,
            }
        ),
    )


def _luhn_check_digit(digits: Column) -> Column:
    valid_digits = F.filter(
        string_array_literal("0123456789"),
        lambda candidate: F.call_function("luhn_check", F.concat(digits, candidate)),
    )
    return valid_digits[0]


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two ISO 13616 check digits, mapping letters to the values 10 to 35."""

    def update_remainder(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.format_string("%02d", 98 - remainder)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _build_name_permutation(secret_key: str, given_names: NamePools) -> dict[str, str]:
    name_map: dict[str, str] = {}
    for pool in given_names.values():
        names = sorted(
            {name.lower() for name in pool} - name_map.keys(),
            key=lambda name: _hmac_digest(secret_key, name),
        )
        if len(names) < 2:
            raise ValueError(
                "each pool of given names needs two names that no other pool has"
            )
        name_map.update(zip(names, [*names[1:], names[0]], strict=True))
    return name_map


def _hmac_digest(secret_key: str, message: str) -> str:
    return hmac.new(secret_key.encode(), message.encode(), "sha256").hexdigest()
