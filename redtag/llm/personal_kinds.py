"""PII kind definitions: candidate patterns and the rules used by each labeler.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the start
of a run, so that no input causes quadratic backtracking or a stack overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from redtag.llm.columns import let

NEVER_MATCH_PATTERN = "(?!)"


def any_of(words: str) -> str:
    """Build a regex alternation from space-separated words; underscores become spaces."""
    return "(?:" + "|".join(words.split()).replace("_", " ") + ")"


# Common given names in English, French, German and Spanish, and a few from elsewhere.
GIVEN_NAMES = any_of(
    "Ahmed Alice Amelia Ana Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine "
    "Charles Chloé Claire Daniel David Diego Elena Elizabeth Emily Emma Fatima Francisco François "
    "George Hans Helen Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph "
    "Juan Julia Jürgen Karen Katrin Klaus Laura Linda Lucía Luis Lukas Manuel Margaret Maria "
    "María Marie Mary Matthew Michael Miguel Mohammed Monika Nathalie Nicolas Olivia Pablo "
    "Patricia Paul Pedro Peter Petra Philippe Pierre Priya Richard Robert Sabine Sarah Sofia "
    "Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang Yuki"
)
# Honorifics that precede a name.
TITLES = any_of("Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora")
# The last word of a street name.
STREET_SUFFIXES = any_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
# Words that mark a capitalized phrase as a non-person entity.
NON_PERSON_WORDS = any_of(
    "Airport Award Bank Center City Commons Company County Foundation Hospital Inc Institute "
    "Library License Ltd Museum Park Policy Prize River School Station University"
)
# Words before a number or key that indicate it is not PII.
NON_PII_CUES = any_of(
    "barcode build checksum commit digest doi ean hash invoice isbn issn md5 model order page "
    "release revision serial sha sha1 sha256 sku timestamp version"
)
# Units after a number that mark it as a quantity.
UNITS = any_of(
    "bytes dollars eur euros gb kg km mb miles people percent times tons units usd years"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: Matches candidates, leftmost first and non-overlapping.
        hint: A cheap prefilter pattern that matches every text containing a candidate.
        typical, harmless: Formats that get a positive or negative vote from the regex labeler.
        listed, ruled_out: Terms that get a positive or negative vote from the gazetteer labeler.
        cue, sequel: Patterns the context labelers match before and after a candidate.
        verify: A range or checksum validator that returns null where it doesn't apply.
        definite: Whether validation alone decides the result, overriding the classifier.
    """

    name: str
    pattern: str
    hint: str = "[0-9]"
    typical: str = NEVER_MATCH_PATTERN
    harmless: str = NEVER_MATCH_PATTERN
    listed: str = NEVER_MATCH_PATTERN
    ruled_out: str = NEVER_MATCH_PATTERN
    cue: str = NEVER_MATCH_PATTERN
    sequel: str = NEVER_MATCH_PATTERN
    verify: Callable[[Column], Column] | None = None
    definite: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def validate(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(value), validate)


def _is_iban(value: Column) -> Column:
    """Check that the ISO 7064 mod-97 checksum equals 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _build_cue_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}}){any_of(words)}(?!\p{{L}}).{{0,20}}\z"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE_PATTERN = "[0-9]{4}(?:[./-][0-9]{2}){2}|(?:[0-9]{1,2}[./-]){2}[0-9]{4}"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_TLD_PATTERN = r"\b" + any_of("com de edu es fr gov io net org uk") + r"\z"
_CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)[0-9 -]{11}"
_EMAIL_CUE_PATTERN = _build_cue_pattern(
    "contact correo courriel e-mail email mail reach write"
)
_CARD_WORDS = "account amex card carte karte konto mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax handy mobile móvil phone tel telefon teléfono téléphone"

# Card and account numbers, social security numbers, and phone numbers in national formats.
_PII_NUMBER_PATTERN = (
    r"(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
    r"|(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})"
)

KINDS = (
    PiiKind(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        typical=r"\.[A-Za-z]{2,}\z",
        listed=_TLD_PATTERN,
        cue=_EMAIL_CUE_PATTERN,
        definite=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        typical=r"^[1-9][0-9]{1,2}\.",
        harmless=r"^[0-9](?:\.[0-9]){3}\z",
        ruled_out=r"^(?:0|127|255)\.",
        cue=_build_cue_pattern("addr address client host ip login server"),
        verify=lambda value: value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}\z"),
        definite=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        typical=rf"^{_PII_NUMBER_PATTERN}\z",
        listed=_CARD_ISSUER_PATTERN,
        cue=_build_cue_pattern(_CARD_WORDS),
        verify=_is_card,
        definite=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+",
        typical=r"^\+[0-9]{1,3}[ .(-]",
        listed=r"^\+(?:1|33|34|39|41|43|44|49|52|55|61|81|86|91)",
        cue=_build_cue_pattern(_PHONE_WORDS),
        verify=lambda value: F.length(_extract_digits(value)).between(9, 15),
        definite=True,
    ),
    PiiKind(
        "number",
        r"(?=[0-9+(])(?<![\w.])(?<![0-9][/-])"
        rf"(?:{_PII_NUMBER_PATTERN}|[0-9](?:[./-]?[0-9]){{6,}}+)(?!\w)",
        typical=rf"^{_PII_NUMBER_PATTERN}\z",
        harmless=rf"^(?:[0-9]+\.[0-9]+|{_DATE_PATTERN})\z",
        listed=_CARD_ISSUER_PATTERN,
        cue=_build_cue_pattern(
            f"{_CARD_WORDS} {_PHONE_WORDS} passport social_security ssn"
        ),
        verify=lambda value: F.when(_is_card(value), True),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        listed="^" + any_of("AT BE CH DE ES FR GB IE IT NL PL PT SE"),
        cue=_build_cue_pattern("account bank compte cuenta iban konto transfer"),
        verify=_is_iban,
    ),
    PiiKind(
        "contact",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        hint=r"at[\])]",
        typical=r"[A-Za-z]{2}\z",
        listed=_TLD_PATTERN,
        cue=_EMAIL_CUE_PATTERN,
    ),
    PiiKind(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        typical=r"^(?=[^a-z]*[a-z])(?=(?:[^A-Z]*[A-Z]){4})(?=(?:[^0-9]*[0-9]){3})\w{32,}\z",
        harmless=r"^[0-9-]+\z|[/-][a-z]{3,}[/-]",
        listed=r"^(?:AIza|AKIA|eyJ|gh[pousr]_|sk[_-]|xox[abp]-)",
        cue=_build_cue_pattern(
            "apikey auth bearer credential key passwd password secret token"
        ),
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![\w.].)[0-9]{{0,4}}+[A-Z]?(?: {_NAME_PATTERN}){{2,4}}",
        listed=rf" {STREET_SUFFIXES}\b",
        ruled_out=rf" {NON_PERSON_WORDS}\z",
        cue=_build_cue_pattern("address adresse deliver_to dirección lives_at resides"),
        sequel=rf"^, {_NAME_PATTERN},? (?:[A-Z]{{2}} )?[0-9]{{5}}",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:Dear|{TITLES})\b)"
        rf"(?:(?:(?={GIVEN_NAMES} )|(?!{_NAME_PATTERN} (?:{GIVEN_NAMES} \p{{Lu}}|{TITLES}\b)))"
        rf"{_NAME_PATTERN}(?: {_NAME_PATTERN}){{1,2}}|(?<=\b{TITLES}\.? ){_NAME_PATTERN})",
        hint=rf"\p{{Lu}}\p{{Ll}}++(?:[ -]|(?<={TITLES})\. )\p{{Lu}}",
        harmless=r"^(?:The|This|These|Das|Der|Die|El|La|Las|Le|Les|Los) ",
        listed=rf"^{GIVEN_NAMES}[ -]",
        ruled_out=rf" (?:{NON_PERSON_WORDS}|{STREET_SUFFIXES})\b",
        cue=rf"(?:\b{TITLES}\.?|(?i:\b(?:author:|dear|name:|name is|regards,|signed)))\s\z",
        sequel=r"^,? (?:aged|asked|replied|said|says|was born|wrote)\b",
    ),
)
