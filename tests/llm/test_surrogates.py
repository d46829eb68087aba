"""Tests for PII surrogate replacement. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from matchmart.llm import queries
from matchmart.llm.entities import GIVEN_NAMES
from matchmart.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    read_input_rows,
    generate_random_words,
    text,
)
from tests.support import get_data_dir, collect_rows

LONG_DOCUMENT_WORDS = generate_random_words("long", 100_000)
ROWS = [
    (
        1,
        "Maria Keller met John Keller. Later Ms. Keller told John that MARIA had left.",
    ),
    (2, "Ольга Петрова и Иван Петров. Νίκος Παπαδόπουλος."),
    (3, "Call +1 (212) 555-0147 or 212-555-0147, not 212.555.0148 or +49 30 55501234."),
    (
        4,
        "🙂 Write to Ann.Lee7@mail.example.com from 10.0.113.25, card 4000 1234 5678 9010, number 900-12-3456.",
    ),
    (5, "ann.lee7@mail.example.com paid with 4000123456789010"),
    (
        6,
        "Version 2.0 of 1.2.3.4.5 came out on 2020-01-02 at 999.1.1.1, said Maria to the Keller.",
    ),
    (7, None),
    (8, ""),
    *[(9, "10.0.113.25")] * 2,
    (
        10,
        "Pay DE89 3704 0044 0532 0130 00 BIC X, or DE89370400440532013000, or GB29 NWBK 6016 1331 9268 19.",
    ),
    (
        11,
        "From 2001:db8::8a2e:370:7334, or 2001:DB8::8A2E:370:7334, to fe80:0:0:0:1:2:3:4 by face::add at 12:30:45",
    ),
    (None, text(LONG_DOCUMENT_WORDS, ["10.0.113.25"] * 3000)),
]


@pytest.fixture(scope="module")
def results(spark) -> list[tuple]:
    docs_df = documents(spark, ROWS)
    replaced_df = replace_personal_data(docs_df, "a key")
    assert replaced_df.columns == [*docs_df.columns, "surrogates"]
    assert_no_python_udfs(replaced_df)
    return collect_rows(replaced_df, "doc_id", "text", "surrogates")


def surrogates(results: list[tuple], doc_id: int | None) -> list[str]:
    return [
        replaced_text[span.start : span.end]
        for row_doc_id, replaced_text, spans in results
        if row_doc_id == doc_id
        for span in spans
    ]


def shape(value: str) -> str:
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def test_name_surrogates_preserve_gender_and_coreference(results):
    maria, keller, john, *later_mentions = surrogates(results, 1)
    assert maria in set(GIVEN_NAMES["latin", "female"]) - {"Maria"}
    assert john in set(GIVEN_NAMES["latin", "male"]) - {"John"}
    assert keller != "Keller" and shape(keller) == shape("Keller")
    assert later_mentions == [keller, keller, john, maria.upper()]


def test_name_surrogates_preserve_script_and_gendered_suffixes(results):
    olga, petrova, ivan, petrov, nikos, papadopoulos = surrogates(results, 2)
    assert (
        olga in GIVEN_NAMES["cyrillic", "female"]
        and ivan in GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch("[А-Я][а-я]{3}ова", petrova) and re.fullmatch(
        "[А-Я][а-я]{3}ов", petrov
    )
    assert nikos in GIVEN_NAMES["greek", "male"] and re.fullmatch(
        "[Α-Ω][α-ω]{9}ος", papadopoulos
    )
    assert not any(name in ROWS[1][1] for name in surrogates(results, 2))


def test_replaces_every_part_of_multi_word_names(spark):
    names_by_template = {
        "Herr Dr. {} kam.": ["Möllenbeck"],
        "Mrs {} {} wrote. Then {} left.": ["Zelda", "Farthing", "Farthing"],
        "{} {} {} spoke.": ["John", "Quincy", "Abernathy"],
        "{} de la {} met Mr. {} van der {}.": ["Maria", "Cruz", "Ludo", "Berg"],
        "Signed: {} {} {} {}": ["Maria", "Keller", "John", "Smith"],
        "Ask Mr. J. R. {} or Dr. A.B. {}.": ["O'Toole", "Lloyd-Evans"],
    }
    docs_df = documents(
        spark,
        enumerate(
            template.format(*names) for template, names in names_by_template.items()
        ),
    )
    replaced_rows = sorted(
        collect_rows(
            replace_personal_data(docs_df, "a key"), "doc_id", "text", "surrogates"
        )
    )
    for (doc_id, replaced_text, _), (template, names) in zip(
        replaced_rows, names_by_template.items(), strict=True
    ):
        replacements = surrogates(replaced_rows, doc_id)
        assert replaced_text == template.format(*replacements)
        assert all(
            original != replacement
            for original, replacement in zip(names, replacements, strict=True)
        )


def test_iban_surrogates_preserve_country_and_format_with_valid_check_digits(results):
    spaced, compact, british = replacements = surrogates(results, 10)
    assert spaced.replace(" ", "") == compact and not any(
        iban in dict(ROWS)[10] for iban in replacements
    )
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", spaced)
    assert re.fullmatch(r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", british)
    for iban in (compact, british.replace(" ", "")):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_ipv6_surrogates_are_valid_and_differ_from_originals(results):
    lower, upper, link_local = replacements = surrogates(results, 11)
    assert upper == lower.upper() and not any(
        address in dict(ROWS)[11] for address in replacements
    )
    assert ipaddress.IPv6Address(lower) != ipaddress.IPv6Address(link_local)


def test_no_area_code_or_exchange_starts_with_zero_or_one(spark):
    entities_df = spark.createDataFrame(
        [("phone", f"212555{suffix:04}") for suffix in range(200)],
        "kind string, entity string",
    )
    surrogate_rows = collect_rows(assign_surrogates(entities_df, "a key"), "surrogate")
    assert len(surrogate_rows) == 200 and all(
        re.fullmatch(r"[2-9]\d\d[2-9]\d{6}", number) for (number,) in surrogate_rows
    )


def test_phone_number_maps_to_same_surrogate_across_formats(results):
    international, national, other, german = surrogates(results, 3)
    assert international.startswith("+1 (") and german.startswith("+49 ")
    assert (
        extract_digits(international)[1:]
        == extract_digits(national)
        not in (extract_digits(other), "2125550147")
    )


def test_surrogates_preserve_format_and_are_consistent_across_documents(results):
    assert all(
        shape(replaced_text) == shape(dict(ROWS)[doc_id])
        for doc_id, replaced_text, _ in results
        if doc_id in (3, 4, 5)
    )
    email, ip_address, card, ssn = replacements = surrogates(results, 4)
    assert not any(value in ROWS[3][1] for value in replacements)
    assert surrogates(results, 5) == [email.lower(), extract_digits(card)]
    assert email.endswith(".com") and all(
        int(octet) < 256 for octet in ip_address.split(".")
    )
    luhn_products = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(card)))
    ]
    assert (
        card[0] == "4"
        and sum(value // 10 + value % 10 for value in luhn_products) % 10 == 0
    )
    assert (
        surrogates(results, 9) == [ip_address] * 2
        and surrogates(results, None) == [ip_address] * 3000
    )


def test_texts_without_personal_data_are_unchanged(results):
    assert len(results) == len(ROWS)
    assert sorted(row for row in results if row[0] in (6, 7, 8)) == [
        (*row, []) for row in ROWS[5:8]
    ]


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    entities = [
        ("surname", consonant + vowel)
        for consonant in "bcdfghklmnprstvz"
        for vowel in "aeio"
    ]
    entities += [("ip", ".".join(f"{number:04}")) for number in range(3000)]
    mapping_df = assign_surrogates(
        spark.createDataFrame(entities, "kind string, entity string"), "a key"
    )
    surrogate_by_entity = dict(collect_rows(mapping_df, "entity", "surrogate"))
    assert len(set(surrogate_by_entity.values())) == len(entities)
    assert not surrogate_by_entity.keys() & surrogate_by_entity.values()


def test_surrogates_are_deterministic_per_key(spark, results):
    entities_df = spark.createDataFrame(
        [("email", "ann.lee7@mail.example.com")], "kind string, entity string"
    )
    same_key_surrogate, other_key_surrogate = (
        assign_surrogates(entities_df, key).first().surrogate
        for key in ("a key", "another key")
    )
    assert same_key_surrogate == surrogates(results, 5)[0] != other_key_surrogate


def test_replaces_only_personal_data_in_sample_corpus(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    originals = dict(read_input_rows("sf0.01", "documents", "doc_id", "text"))
    replaced_texts = dict(
        collect_rows(
            queries.pii_surrogates(spark, get_data_dir("sf0.01")), "doc_id", "text"
        )
    )
    pairs = set()
    for doc_id, original in originals.items():
        assert pii_pattern.split(replaced_texts[doc_id]) == pii_pattern.split(original)
        pairs.update(
            zip(
                pii_pattern.findall(original),
                pii_pattern.findall(replaced_texts[doc_id]),
                strict=True,
            )
        )
    original_values, surrogate_values = map(set, zip(*pairs, strict=True))
    assert (
        len(original_values) == len(surrogate_values) == len(pairs)
        and not original_values & surrogate_values
    )


def test_handles_empty_input(spark):
    assert collect_rows(replace_personal_data(documents(spark, []), "a key")) == []
