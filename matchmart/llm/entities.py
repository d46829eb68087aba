"""Detect, classify and normalize mentions of personally identifiable information (PII) in text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.llm.expressions import (
    regex_alternation,
    case_when,
    let,
    string_array_literal,
)

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender.
GIVEN_NAMES: NamePools = {
    (
        "latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica
        Julia Laura Linda Lisa Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan
        """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David François Hans James Javier John José Joseph Juan Klaus
        Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William
        """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics mark the start of a name. They are left unchanged because they indicate its gender.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
# Particles that precede a surname. These are also left unchanged.
PARTICLES = (
    "bin",
    "da",
    "de",
    "de la",
    "del",
    "di",
    "dos",
    "van",
    "van den",
    "van der",
    "von",
)

# Country codes supported by IBAN detection.
IBAN_COUNTRIES = """
AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL PT RO SE SI SK TR UA
""".split()

_HEX = "[0-9A-Fa-f]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"

NUMBER_PATTERNS = {
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+\d{1,3}(?:[ .()-]{0,2}\d){7,12}",
}
CODE_PATTERNS = {
    # Only the bank code may be all letters, so a trailing uppercase word is not matched as part of the IBAN.
    "iban": rf"(?=[A-Z]{{2}}\d){regex_alternation(IBAN_COUNTRIES)}\d\d ?[A-Z\d]{{4}}"
    r"(?: ?(?=[A-Z]*+\d)[A-Z\d]{4}){1,6}(?: ?\d{1,3})?",
    # Global, private and link-local addresses, in full or zero-compressed form.
    "ipv6": rf"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)"
    rf"(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
}
EMAIL_PATTERN = rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,8}}"
COUNTRY_CODE_PATTERN = r"^\+(?:[17]|\d{2,3}(?=\D)|\d{2})"

_STRUCTURED_PII_PATTERN = "|".join(
    [
        rf"(?=[\d(+])(?<!\w|\d\.)(?:{'|'.join(NUMBER_PATTERNS.values())})(?![\w@])",
        rf"(?=[23A-Zf])(?<!\w)(?:{'|'.join(CODE_PATTERNS.values())})(?![\w@])",
        EMAIL_PATTERN,
    ]
)
_WORD_START = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
_NAME_WORD = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"


def mention_pattern(text: Column, given_names: NamePools) -> Column:
    """Build a regex matching all PII mentions in `text`, or return null if it cannot contain any.

    A person's name is detected as a title or known given name followed by a surname, with an optional middle name,
    initials and particles. Each capitalised word of a detected name then matches anywhere in the text, including on
    its own or in uppercase.
    """
    given_name_pattern = regex_alternation(
        name for pool in given_names.values() for name in pool
    )
    prefix_pattern = (
        rf"(?:{regex_alternation(TITLES)}\.?(?: {_NAME_WORD})?|{given_name_pattern})"
    )
    full_name_pattern = rf"{prefix_pattern}(?: {_NAME_WORD})?(?: ?(?<!\p{{L}})\p{{Lu}}\.){{0,3}}(?: {regex_alternation(PARTICLES)})? {_NAME_WORD}"
    # The lookahead allows overlapping matches, so one name cannot consume the title or given name of the next.
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(f"{_WORD_START}(?=({full_name_pattern}))"), 1),
        " ",
    )
    name_words = F.array_except(
        F.regexp_extract_all(full_names, F.lit(_NAME_WORD), 0),
        string_array_literal(TITLES),
    )

    def build_pattern(names: Column) -> Column:
        start = f"{_STRUCTURED_PII_PATTERN}|{_WORD_START}(?:"
        end = r")(?![\p{L}\p{N}])"
        combined_pattern = F.concat(
            F.lit(start), names, F.lit("|"), F.upper(names), F.lit(end)
        )
        return F.when(names != "", combined_pattern).when(
            text.rlike("[0-9@]"), F.lit(_STRUCTURED_PII_PATTERN)
        )

    # Sort descending so that a compound name is tried before its prefix.
    return let(F.array_join(F.sort_array(name_words, asc=False), "|"), build_pattern)


def classify_mention(mention: Column, given_names: NamePools) -> Column:
    """Return the entity type: `email`, a key of `NUMBER_PATTERNS` or `CODE_PATTERNS`, `given_name` or `surname`."""
    known_names = string_array_literal(
        name.lower() for pool in given_names.values() for name in pool
    )
    cases = [
        (mention.contains("@"), "email"),
        *(
            (mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in (NUMBER_PATTERNS | CODE_PATTERNS).items()
        ),
        (F.array_contains(known_names, F.lower(mention)), "given_name"),
    ]
    return case_when((condition, F.lit(kind)) for condition, kind in cases).otherwise(
        "surname"
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form of a mention, so that different formats of the same entity compare equal.

    Card numbers, SSNs and phone numbers are reduced to their digits, without the country code. All other mentions are
    lowercased with spaces removed.
    """
    digits = F.regexp_replace(mention, rf"{COUNTRY_CODE_PATTERN}|\D", "")
    return F.when(kind.isin("card", "ssn", "phone"), digits).otherwise(
        F.replace(F.lower(mention), F.lit(" "))
    )
