"""PII kinds and their candidate patterns, validators, gazetteers and context cues.

Patterns are possessive or anchored to the start of a run, so that they match in linear time and
do not overflow the stack on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
)

from tiercast.functions.arrays import let

# Common given names and family names in English, French, German and Spanish.
GIVEN_NAMES = """
    alice andrew anna antonio barbara carlos carmen charles daniel david elizabeth emily emma
    francisco george hans isabel jacques james jane javier jean jennifer jessica john joseph josé
    juan julia karen klaus laura linda manuel maria marie mary michael michel nathalie patricia paul
    peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william
    wolfgang
"""
FAMILY_NAMES = """
    anderson becker bernard brown clark davis doe dubois durand fernández fischer garcia garcía
    gonzález harris hernández hoffmann jackson johnson jones laurent lefebvre lewis lópez martin
    martínez meyer miller moore moreau müller pérez robinson rodríguez sánchez schmidt schneider
    smith taylor thompson wagner walker weber williams wilson
"""
# Words that end or begin a street name.
STREET_SUFFIXES = (
    "avenue boulevard court drive lane place road square straße street way weg"
)
STREET_PREFIXES = "avenida avenue boulevard calle chemin paseo plaza rue"
# Access key prefixes of widely used services.
KEY_PREFIXES = "ghp gho github glpat pk sk xoxb xoxp"
# Common top-level domains.
TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk"
# Words indicating that a span is ordinary prose, a title or a placeholder.
COMMON_WORDS = """
    and avec company das der die dummy for general inc les license los new of placeholder public
    sample states the und united university with your
"""
# Preceding words indicating that a span is a non-personal identifier.
NON_PII_CUES = (
    "build|checksum|commit|digest|hash|invoice|isbn|md5|order|published|release|released|revision"
    "|serial|sha|sha1|sha256|sku|tracking|version"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidates in texts that match the cheaper ``hint`` prefilter. ``check``
    validates a candidate, and ``usual_form`` matches the typical format. ``first_words`` and
    ``last_words`` are gazetteers, ``cues`` are context keywords that precede a span, and ``prior``
    is the prior probability that a candidate is PII.
    """

    name: str
    pattern: str
    hint: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    usual_form: str | None = None
    first_words: str = ""
    last_words: str = ""
    cues: str | None = None
    prior: float = 0.25


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, k: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(k % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda total, n: total + n) % 10 == 0


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _is_issued_id(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


def _is_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def compute_checksum(iban: Column) -> Column:
        rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
        return aggregate(split(rotated, ""), lit(0), update_remainder)

    return let(replace(value, lit(" ")), compute_checksum) == 1


# Rule-based kinds: a match is PII if it passes validation, with no labeler votes involved.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    PiiKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip),
    PiiKind("card", r"[0-9](?:[ -]?[0-9])++", check=_is_card),
    PiiKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", check=_is_phone),
)

# With a prior of 0.03, a candidate needs two positive votes to be classified as PII.
LEARNED_KINDS = (
    PiiKind(
        "secret",
        r"(?<![\w+/.-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[\w+/-]{20,}+",
        usual_form=r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})|AKIA\w{16}|[a-z]+[_-]\w{24,}",
        first_words=KEY_PREFIXES,
        cues="api_key|apikey|bearer|key|passwd|password|secret|token",
        prior=0.03,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}\b",
        usual_form=r"(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}",
        cues="call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    ),
    PiiKind(
        "account_number",
        r"(?<![\w+])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}(?![ -]?[0-9])\b",
        check=_passes_luhn,
        usual_form=r"[0-9]{4}(?:[ -][0-9]{4,6}){2,3}",
        cues="account|amex|card|carte|karte|konto|mastercard|tarjeta|visa",
        prior=0.03,
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_is_iban,
        cues="account|bank|compte|cuenta|iban|konto",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        check=_is_issued_id,
        cues="social security|ssn|taxpayer",
    ),
    PiiKind(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="birth|birthday|born|dob|geboren|nacida|nacido|naissance",
    ),
    PiiKind(
        "address",
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        first_words=STREET_PREFIXES,
        last_words=STREET_SUFFIXES,
        cues="address|adresse|dirección|live at|lives at|ship to",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ [\[(]?at[\])]? [\w-]++(?: [\[(]?dot[\])]? [\w-]++){1,4}",
        hint=r"dot[\]) ]",
        usual_form=r".* [\[(]at[\])] .*",
        last_words=TOP_LEVEL_DOMAINS,
        cues="contact|e-mail|email|mail|write to",
    ),
    PiiKind(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Call|Contact|Dear|Frau|Hello|Herr|Madame|Monsieur|Señor)"
        r" \p{Lu}\p{Ll}++",
        hint="",
        first_words=GIVEN_NAMES,
        last_words=FAMILY_NAMES,
        cues="contact|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|señor|señora|signed",
        prior=0.03,
    ),
)
