"""PII candidate detectors and the labeling functions that vote on their matches.

Patterns use possessive quantifiers and match only from the start of a run, so they take linear time
and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

LABELERS = ("validity", "layout", "gazetteer", "cue", "boundary")
FEATURES = ("is_assigned", "is_quoted", "is_grouped", "is_long")

# Common given names in English, German, French, Spanish and Portuguese.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Catherine Charles Christian
    Claire Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane
    Javier Jean Jennifer Jessica João John Jorge José Joseph Juan Julia Jürgen Karen Klaus Laura
    Linda Louis Lucas Lucía Luis Manuel Maria María Marie Mary Matthew Michael Michel Miguel Monika
    Nathalie Nicolas Olivia Pablo Patricia Paul Paulo Pedro Peter Petra Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
# Words that mark a capitalised phrase as the name of an organisation, a place or a work.
NON_PERSON_WORDS = """
    Airport Avenue Bank Church City College Company Corporation Foundation Hospital Hotel Institute
    Library License Museum Park Road School Square Station Street University
"""
# Words that precede a person's name but are not part of it.
SALUTATIONS = (
    "Contact Dear Dr Frau Hello Herr Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
)
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
# Context words indicating that the following number or code is not PII.
NEGATIVE_CUES = (
    "build checksum commit hash invoice isbn order release serial sku tracking version"
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _passes_luhn(value: Column) -> Column:
    weighted_digits = transform(
        split(reverse(_extract_digits(value)), ""),
        lambda digit, i: digit.cast("int") * (i % 2 + 1),
    )
    digit_sums = transform(weighted_digits, lambda n: when(n > 9, n - 9).otherwise(n))
    return aggregate(digit_sums, lit(0), lambda acc, n: acc + n) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return remainder == 1


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."), _matches("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$")
    )


@dataclass(frozen=True)
class SpanDetector:
    """A regex detector for one PII kind, with the rules each labeler applies to its candidates.

    A text is scanned only if it satisfies ``trigger``, a key of ``TRIGGERS``. Matches that pass
    ``plausible`` become candidates. Valid candidates from a ``base`` detector are always reported.
    ``usual``, ``known`` and ``harmless`` are regexes matched against the value; ``cues`` are context
    words that precede it.
    """

    kind: str
    trigger: str
    pattern: str
    cues: str
    base: bool = False
    plausible: Callable[[Column], Column] | None = None
    valid: Callable[[Column], Column] | None = None
    usual: str | None = None
    known: str | None = None
    harmless: str | None = None


TRIGGERS: dict[str, Callable[[Column], Column]] = {
    "has_at_sign": lambda text: text.contains("@"),
    "has_spelled_at": lambda text: text.contains("[at]") | text.contains("(at)"),
    "has_digit": _matches("[0-9]"),
    "has_capital": _matches(r"\p{Lu}"),
}

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_EMAIL_CUES = "contact correo courriel email kontakt mail mailto write"
_PHONE_CUES = (
    "call cell fax mobile phone tel telefon teléfono telephone téléphone whatsapp"
)

DETECTORS = (
    SpanDetector(
        "email",
        "has_at_sign",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        _EMAIL_CUES,
        base=True,
        valid=_matches("@"),
        usual=r"\.[A-Za-z]{2,12}$",
        known=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.",
        harmless="(?i)^(?:admin|info|no-?reply|sales|support)@",
    ),
    SpanDetector(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "address client host ip login server",
        base=True,
        valid=_has_valid_octets,
        usual=r"^[12]?[0-9]{2}(?:\.[12]?[0-9]{1,2}){3}$",
        harmless=r"^(?:0|10|127|192\.168|255)\.",
    ),
    SpanDetector(
        "card",
        "has_digit",
        "[0-9](?:[ -]?[0-9])++",
        "amex card carte credit karte kreditkarte mastercard tarjeta visa",
        base=True,
        plausible=_has_digit_count(13, 19),
        valid=_passes_luhn,
        usual=r"^(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$",
        known="^(?:4|5[1-5]|3[47]|6011|65)",
    ),
    SpanDetector(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        base=True,
        plausible=_has_digit_count(7, 40),
        valid=_has_digit_count(9, 15),
        usual=r"^\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?[ .-][0-9]{2}",
        known=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)[ .(-]",
    ),
    SpanDetector(
        "email",
        "has_spelled_at",
        rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?"
        rf"{_LABEL}++(?:(?:\.| ?[\[(]dot[\])] ?){_LABEL}++)++",
        _EMAIL_CUES,
        usual=r"[^A-Za-z0-9][A-Za-z]{2,12}$",
        known=rf"(?i)at[\])] ?{_regex_alternation(MAIL_PROVIDERS)}\b",
    ),
    SpanDetector(
        "phone",
        "has_digit",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{2,8}+(?:[ .-][0-9]{2,4}){0,3}+(?![0-9])",
        _PHONE_CUES,
        plausible=_has_digit_count(9, 12),
        usual=r"^(?:\([0-9]{2,3}\) ?|[0-9]{3}[.-])[0-9]{3,5}[.-][0-9]{4}$",
        harmless=r"^\(?8(?:00|77|88)\b",
    ),
    SpanDetector(
        "national_id",
        "has_digit",
        "(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        "security social ssn taxpayer",
        valid=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    SpanDetector(
        "iban",
        "has_digit",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "account bank compte cuenta iban konto",
        valid=_passes_mod_97,
        known="^(?:AT|BE|BR|CH|DE|ES|FR|GB|IT|NL|PT)",
    ),
    SpanDetector(
        "secret",
        "has_digit",
        "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        "apikey bearer key passwd password secret token",
        plausible=_matches("^(?=[^0-9]*+[0-9])[^A-Za-z]*+[A-Za-z]"),
        known="^(?:AIza|AKIA|gh[opsu]_|sk[_-]|xox[bp]-)",
    ),
    SpanDetector(
        "address",
        "has_digit",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {_regex_alternation(STREET_TYPES)}\b",
        "address deliver home live lives resides ship",
        known=rf" {_regex_alternation(STREET_TYPES)}$",
    ),
    SpanDetector(
        "name",
        "has_capital",
        rf"(?=\p{{Lu}})(?!{_regex_alternation(SALUTATIONS)} ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+",
        f"{SALUTATIONS} name nom nombre regards signed sincerely",
        known=rf"^({_regex_alternation(GIVEN_NAMES)}) (?!\1\b)",
        harmless=rf"\b{_regex_alternation(NON_PERSON_WORDS)}\b",
    ),
)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _has_preceding_cue(cues: str, before: Column) -> Column:
    """Return 1 if a cue is among the three words preceding the span, else 0."""
    up_to_two_words = r"(?:\P{L}++\p{L}++){0,2}\P{L}*+\z"
    return before.rlike(
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}{up_to_two_words}"
    ).cast("int")


def votes(
    detector: SpanDetector,
    value: Column,
    is_valid: Column,
    before: Column,
    after: Column,
) -> Column:
    """Return a candidate's votes in ``LABELERS`` order: 1 (positive), -1 (negative) or 0 (abstain)."""

    def matches_pattern(pattern: str | None) -> Column:
        return value.rlike(pattern) if pattern else lit(False)

    is_repetitive = value.rlike(r"^(?:([0-9])(?:[ .-]?\1)++$|(\p{L}++) \2\b)")
    is_partial_token = before.rlike(r"(?:[\p{L}0-9]|[0-9][.-])\z") | after.rlike(
        r"^(?:\p{L}|[.-]?[0-9])"
    )
    return array(
        _vote(is_valid, ~is_valid),
        _vote(matches_pattern(detector.usual), is_repetitive),
        _vote(matches_pattern(detector.known), matches_pattern(detector.harmless)),
        _has_preceding_cue(detector.cues, before)
        - _has_preceding_cue(NEGATIVE_CUES, before),
        -is_partial_token.cast("int"),
    )


def features(value: Column, before: Column) -> Column:
    """Return a candidate's ``FEATURES`` as 0/1 flags. The classifier learns their weights."""
    flags = (
        before.rlike(r"""[:=]\s*["']?\z"""),
        before.rlike(r"""["'<(]\z"""),
        value.rlike("[ -]"),
        length(value) >= 16,
    )
    return array(*(flag.cast("int") for flag in flags))
