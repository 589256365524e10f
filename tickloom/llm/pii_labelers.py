"""PII kinds, each with a candidate pattern and three labeling functions.

A labeler votes 1 for PII, -1 for non-PII and 0 to abstain. The *regex* labeler validates a candidate's format and check
digits, the *gazetteer* labeler looks up parts of it in word lists, and the *context* labeler checks the preceding words.

Patterns use possessive quantifiers and match only at the start of a run, which avoids backtracking over long texts and
per-character recursion. They produce the same matches as their unoptimized equivalents.
"""

from __future__ import annotations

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
    transform,
    when,
)

# Common given names in English, Spanish, French and German.
_GIVEN_NAMES = """
    Alice Ana Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Christopher Claire Daniel
    David Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Luis Manuel Margaret Maria María Marie Mary Matthew Michael
    Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang
""".split()
# Words indicating that a capitalized phrase names a place, an organization or a document.
_NON_PERSON_WORDS = """
    Airport Avenue Bank City College Company Foundation Hospital Inc Institute License Ltd Museum Park Public Road
    School Street University
""".split()
# Common top-level domains, and role-based mailboxes that do not identify a person.
_TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk".split()
_ROLE_MAILBOXES = "admin info noreply postmaster sales support webmaster".split()
# Major card network prefixes, private and loopback IP prefixes, and common country calling codes.
_CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
_LOCAL_NETWORKS = "0. 10. 127. 169.254. 192.168. 255.".split()
_CALLING_CODES = "+1 +33 +34 +39 +44 +49 +52 +55 +61 +7 +81 +86 +91".split()
# North American toll-free area codes, IBAN country codes, and well-known access key prefixes.
_TOLL_FREE = "800 833 844 855 866 877 888".split()
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
_KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()
# Context cues indicating that the following number is a non-personal identifier.
_NON_PII_CUES = "build|checksum|commit|invoice|isbn|md5|order|release|section|serial|sha1|sha256|sku|version"

# Placeholder values used instead of real secrets in examples and config files.
_PLACEHOLDERS = (
    "false hidden none null optional redacted required string true undefined".split()
)

_PASSWORD_CUES = "password|passwd|passwort|passphrase|pwd"
_SECRET_CUES = f"{_PASSWORD_CUES}|secret|token|key|bearer"
_SECRET_KEY_PATTERN = rf"""(?i:{_SECRET_CUES})["']? ?"""

Labeler = Callable[[Column], Column]


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return when(lit(against), -1).when(lit(in_favour), 1).otherwise(0)


def _binary_vote(is_valid: Column) -> Column:
    return when(is_valid, 1).otherwise(-1)


def _abstain(value: Column) -> Column:
    return lit(0)


def _regex_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(rf"\Q{word}\E" for word in words) + ")"


def _starts_with(value: Column, prefixes: list[str]) -> Column:
    return value.rlike(f"^{_regex_alternation(prefixes)}")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = split(reverse(_extract_digits(value)), "")
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


def _is_ipv6(value: Column) -> Column:
    groups = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
    is_compressed = value.rlike(f"^{groups}*::{groups}*$") & value.rlike(
        "^[0-9A-Fa-f]{4}(?<![A-Fa-f]{4})"
    )
    return value.rlike(f"^{groups}{{7}}$") | is_compressed


def _looks_random(value: Column) -> Column:
    """Check whether a value is long enough to be a secret and has letters next to digits or symbols, or mid-word capitals."""
    return (length(value) >= 8) & value.rlike(
        r"\p{L}[0-9!#$%&*+/=@]|[0-9]\p{L}|\p{Ll}\p{Lu}"
    )


def _is_placeholder(value: Column) -> Column:
    """Check whether a value is a known placeholder, only punctuation, a template variable or the start of a function call."""
    return value.rlike(
        rf"""(?i)^\W*+{_regex_alternation(_PLACEHOLDERS)}?\W*+$|^["']?(?:[<{{]|\$[{{(])|^[a-z_.]++[(\[]["')]"""
    )


@dataclass(frozen=True)
class Kind:
    """Detection rules for one kind of PII. ``trigger`` is a prefilter: only texts matching it are searched for ``pattern``.

    A candidate of a *base* kind is always treated as PII if the regex labeler accepts it.
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    regex: Labeler = _abstain
    gazetteer: Labeler = _abstain
    is_base: bool = False

    def context(self, left_context: Column) -> Column:
        """Return the context labeler's vote, based on the three words preceding a candidate."""

        def has_cue(cues: str) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"
            )

        return has_cue(self.cues).cast("int") - has_cue(_NON_PII_CUES).cast("int")


_DIGIT = "[0-9]"

KINDS = (
    Kind(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="e-?mail|contact|write|correo|courriel",
        regex=lambda value: lit(1),
        gazetteer=lambda value: _vote(
            value.rlike(rf"(?i)\.{_regex_alternation(_TOP_LEVEL_DOMAINS)}$"),
            value.rlike(f"(?i)^{_regex_alternation(_ROLE_MAILBOXES)}@"),
        ),
        is_base=True,
    ),
    Kind(
        "ip",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="ip|address|client|host|login",
        regex=lambda value: _binary_vote(
            forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
        ),
        gazetteer=lambda value: _vote(against=_starts_with(value, _LOCAL_NETWORKS)),
        is_base=True,
    ),
    Kind(
        "card",
        trigger=_DIGIT,
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues="card|visa|mastercard|amex|account|tarjeta|carte|kreditkarte",
        regex=lambda value: _binary_vote(_is_card(value)),
        gazetteer=lambda value: _binary_vote(
            _starts_with(value, _CARD_PREFIXES) & (length(_extract_digits(value)) >= 12)
        ),
        is_base=True,
    ),
    Kind(
        "phone",
        trigger=_DIGIT,
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues="phone|tel|call|mobile|fax|teléfono|téléphone|telefon",
        regex=lambda value: _binary_vote(length(_extract_digits(value)).between(9, 15)),
        gazetteer=lambda value: _vote(
            _starts_with(value, _CALLING_CODES), length(_extract_digits(value)) < 7
        ),
        is_base=True,
    ),
    Kind(
        "telephone",
        trigger=_DIGIT,
        pattern=r"(?=[(0-9])(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        cues="phone|tel|call|mobile|fax|teléfono|téléphone|telefon",
        regex=lambda value: _vote(
            value.rlike(r"[(-]"), ~_extract_digits(value).rlike("^[2-9]..[2-9]")
        ),
        gazetteer=lambda value: _vote(
            against=_starts_with(_extract_digits(value), _TOLL_FREE)
        ),
    ),
    Kind(
        "ssn",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cues="ssn|security|taxpayer",
        regex=lambda value: _binary_vote(~value.rlike("^(?:000|666|9)|-00-|-0000")),
    ),
    Kind(
        "iban",
        trigger=_DIGIT,
        pattern=r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        cues="iban|account|konto|cuenta|compte",
        regex=lambda value: _binary_vote(_is_iban(value)),
        gazetteer=lambda value: _vote(_starts_with(value, _IBAN_COUNTRIES)),
    ),
    Kind(
        "address",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![0-9]{2})[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){1,3} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)\b",
        cues="address|lives?|living|resides?|ship|deliver",
        regex=lambda value: lit(1),
    ),
    Kind(
        "secret",
        trigger=_DIGIT,
        pattern=r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+",
        cues=_SECRET_CUES,
        gazetteer=lambda value: _vote(
            _starts_with(value, _KEY_PREFIXES) & (length(value) >= 20)
        ),
    ),
    Kind(
        "secret_value",
        trigger=f"[:=](?<={_SECRET_KEY_PATTERN}.)",
        pattern=rf"""(?=\S)(?<=[:= ])(?<={_SECRET_KEY_PATTERN}[:=] {{0,3}})(?:"[^"\n]++"|'[^'\n]++'|[^\s:=]\S*+)""",
        cues=_PASSWORD_CUES,
        regex=lambda value: _vote(_looks_random(value), _is_placeholder(value)),
        gazetteer=lambda value: _vote(
            _starts_with(value, _KEY_PREFIXES), _is_placeholder(value)
        ),
    ),
    Kind(
        "private_key",
        trigger="-----BEGIN ",
        pattern=r"-----BEGIN [A-Z ]{1,40}+-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}+-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
        cues="key|private|secret",
        regex=lambda value: _binary_vote(value.rlike("^-----BEGIN [A-Z ]*PRIVATE KEY")),
    ),
    Kind(
        "ipv6",
        trigger=":[0-9A-Fa-f]{0,4}+:",
        pattern=r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?+[0-9A-Fa-f]{1,4}+){1,7}+(?![0-9A-Za-z])",
        cues="ip|ipv|client|host",
        regex=lambda value: _binary_vote(_is_ipv6(value)),
        gazetteer=lambda value: _vote(
            against=~value.contains("::") & (length(value) <= 17)
        ),
    ),
    Kind(
        "name",
        trigger="",
        pattern=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
        cues="mr|mrs|ms|dr|prof|herr|frau|señor|señora|monsieur|madame|name|signed",
        regex=lambda value: _vote(against=value.rlike(r"^(\S+) \1(?: |$)")),
        gazetteer=lambda value: _vote(
            value.rlike(f"(?:^| ){_regex_alternation(_GIVEN_NAMES)} "),
            value.rlike(f"(?:^| ){_regex_alternation(_NON_PERSON_WORDS)}(?: |$)"),
        ),
    ),
)

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.is_base)
