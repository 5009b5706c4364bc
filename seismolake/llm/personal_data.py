"""Detection patterns and surrogate generators for each type of personal data (PII).

All logic is implemented as column expressions, and patterns use Java regex syntax.
"""

import hmac
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Camille Carmen Charlotte Clara Elena Elizabeth Emily Emma Fatima Hannah "
        "Isabel Jane Jennifer Julia Katharina Laura Linda Lucía Maria María Marie Mary Olivia "
        "Priya Sarah Sofia Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Alejandro Andreas Antonio Carlos Daniel David Diego François Hans Jacques James "
        "Javier John José Juan Klaus Louis Lucas Luis Matthew Michael Miguel Mohammed Oliver Paul "
        "Peter Pierre Richard Robert Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

# Honorifics that indicate a name follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra г-н г-жа κος κα"

# Surname suffixes that indicate gender or origin. Surrogates preserve them.
SURNAME_SUFFIXES = "ová ova ska ski dóttir ова ов ева ев ина ин ская ский ος ου ης ας"

# Each character's replacement is sampled from the alphabet of the first matching pattern.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{IsArabic}": "".join(map(chr, range(0x0628, 0x063B))),
    r"\p{IsHebrew}": "".join(map(chr, range(0x05D0, 0x05EB))),
    r"\p{IsHan}": "".join(map(chr, range(0x4E00, 0x4E80))),
    ".": "abcdefghijklmnopqrstuvwxyz",
}

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}*+(?:-\p{Lu}\p{L}++)?"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_PREFIX_PATTERN = (
    r"""(?i:token|secret|password|passwd|apikey|key)["']? ?[=:] ?["']?"""
)


@dataclass(frozen=True)
class KeyedRandom:
    """Keyed pseudorandom number generator for one surrogate generation attempt."""

    secret: str
    seed: Column
    surplus: int
    """Number of extra characters to add when the original format causes too many collisions."""

    def below(self, upper_bound: Column | int, position: Column) -> Column:
        return pmod(xxhash64(self.seed, position), lit(upper_bound)).cast("int")


def _scramble_characters(
    value: Column, draw: KeyedRandom, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each digit, vowel and consonant with a random one, preserving letters' scripts."""

    def replace_char(char: Column, position: Column) -> Column:
        alphabet = coalesce(
            *(when(char.rlike(regex), chars) for regex, chars in alphabets.items())
        )
        return substring(alphabet, draw.below(length(alphabet), position) + 1, 1)

    padded = rpad(value, length(value) + draw.surplus, value) if draw.surplus else value
    return array_join(transform(split(padded, ""), replace_char), "")


def _generate_secret(value: Column, draw: KeyedRandom) -> Column:
    hex_secret = _scramble_characters(value, draw, {r"\d": "0123456789", ".": "abcdef"})
    return when(value.rlike("^[0-9a-f]+$"), hex_secret).otherwise(
        _scramble_characters(value, draw)
    )


def _apply_checksum(
    payload: Column, add_checksum: Callable[[Column], Column]
) -> Column:
    """Apply ``add_checksum``, evaluating ``payload`` once however often it is referenced."""
    return transform(array(payload), add_checksum)[0]


def _generate_card_number(value: Column, draw: KeyedRandom) -> Column:
    """Generate a card number with the original network digit and a valid Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    def add_check_digit(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(digits, pmod(-total, lit(10)).cast("string"))

    middle_digits = _scramble_characters(substring(value, 2, length(value) - 2), draw)
    return _apply_checksum(concat(left(value, lit(1)), middle_digits), add_check_digit)


def _generate_iban(value: Column, draw: KeyedRandom) -> Column:
    """Generate an IBAN with the original country code and valid check digits."""
    country = left(value, lit(2))

    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def add_check_digits(account: Column) -> Column:
        chars = split(concat(account, country, lit("00")), "")
        check_digits = 98 - aggregate(chars, lit(0), update_mod97)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    return _apply_checksum(
        _scramble_characters(substr(value, lit(5)), draw), add_check_digits
    )


def _generate_ip_address(value: Column, draw: KeyedRandom) -> Column:
    """Generate an IP address, preserving octet lengths unless there are too many collisions."""

    def generate_octet(original: Column, position: Column) -> Column:
        width = lit(0) if draw.surplus else length(original)
        min_value = lit([0, 1, 10, 100])[width]
        num_values = lit([256, 9, 90, 155])[width]
        return (min_value + draw.below(num_values, position)).cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _generate_given_name(value: Column, draw: KeyedRandom) -> Column:
    """Map a name to another of the same script and gender using a keyed cyclic permutation."""
    successors = []
    for names in GIVEN_NAMES.values():
        cycle = names.lower().split()
        cycle.sort(
            key=lambda name: hmac.digest(draw.secret.encode(), name.encode(), "sha256")
        )
        successors += [
            f"{name}:{next_name}"
            for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return str_to_map(lit(",".join(successors)))[value]


@dataclass(frozen=True)
class EntityPattern:
    """Regex for one format of an entity type. Only the ``body`` of a mention is replaced."""

    kind: str
    body: str
    lead: str = ""
    tail: str = ""


# Listed in priority order: the first matching pattern is used.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){0,8}",
        tail=r"\.\p{L}{2,}+",
    ),
    EntityPattern(
        "secret", r"(?=[\w/+-]{0,64}\d)[\w/+-]{8,}+", lead=_SECRET_PREFIX_PATTERN
    ),
    EntityPattern("secret", r"[\w-]{16,}+", lead="AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"),
    EntityPattern("secret", r"(?=[a-fA-F]{0,31}\d)[0-9a-fA-F]{32,}+"),
    EntityPattern(
        "iban",
        r"[A-Z]{2}\d\d(?=[A-Z ]{0,6}\d)(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?" + _WORD_END,
    ),
    EntityPattern(
        "card", r"(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
    ),
    EntityPattern("national_id", r"\d{3}-\d\d-\d{4}(?!\d)"),
    EntityPattern(
        "phone",
        r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}(?!\d)",
        r"(?:\+1[ .-]?)?",
    ),
    EntityPattern(
        "phone",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}(?!\d)",
        lead=r"\+\d{1,3}[ .-]|\+[17]|\+\d\d",
    ),
    EntityPattern(
        "ip_address",
        rf"(?=\d)(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.?\d)",
    ),
)
NAME_PATTERNS = (
    EntityPattern("given_name", "|".join(ALL_GIVEN_NAMES)),
    EntityPattern(
        "family_name", ".{2,}?", tail=SURNAME_SUFFIXES.replace(" ", "|") + "|"
    ),
)

SURROGATE_GENERATORS: dict[str, Callable[[Column, KeyedRandom], Column]] = {
    "secret": _generate_secret,
    "iban": _generate_iban,
    "card": _generate_card_number,
    "ip_address": _generate_ip_address,
    "given_name": _generate_given_name,
}


def mention_pattern(text: Column) -> Column:
    """Build a regex that matches every entity mention in a text.

    A person is detected by a title, or by a known given name followed by a capitalised word. The
    name spans all consecutive capitalised words, stopping at another person's title. Each word of
    the name then counts as a mention anywhere in that text, even on its own.
    """
    title = rf"(?:{TITLES.replace(' ', '|')})\.? "
    given_name_lookahead = rf"(?=(?:{'|'.join(ALL_GIVEN_NAMES)}) {_NAME_PATTERN})"
    candidate_start = rf"{_WORD_START}(?=[\p{{L}}-]{{2,14}}+\.? \p{{Lu}})"
    full_name = rf"{_NAME_PATTERN}(?: (?!{title}{_NAME_PATTERN}){_NAME_PATTERN})*+"
    person = (
        rf"{candidate_start}(?:(?:{title}){{1,3}}|{given_name_lookahead})({full_name})"
    )
    name_tokens = split(array_join(regexp_extract_all(text, lit(person), 1), " "), " ")
    sorted_tokens = sort_array(array_distinct(array_remove(name_tokens, "")), asc=False)

    entity_regex = "|".join(
        f"(?:{p.lead})(?:{p.body})(?:{p.tail})" for p in ENTITY_PATTERNS
    )
    return concat(
        lit(rf"{_WORD_START}(?:{entity_regex}|(?=\p{{Lu}})(?:"),
        concat_ws("|", sorted_tokens, lit("(?!)")),
        lit(f"){_WORD_END})"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of its ``kind``, ``lead``, ``body`` and ``tail``."""
    cases = []
    for pattern in (*ENTITY_PATTERNS, *NAME_PATTERNS):
        regex = f"^({pattern.lead})({pattern.body})({pattern.tail})$"
        fields = (
            regexp_extract(mention, regex, group).alias(name)
            for group, name in enumerate(("lead", "body", "tail"), 1)
        )
        cases.append(
            when(mention.rlike(regex), struct(lit(pattern.kind).alias("kind"), *fields))
        )
    return coalesce(*cases)


def normalize_entity(kind: Column, body: Column) -> Column:
    """Normalize an entity to lowercase letters and digits. IP addresses are left unchanged."""
    normalized = lower(regexp_replace(body, r"[^\p{L}\p{N}]", ""))
    return when(kind == "ip_address", body).otherwise(normalized)


def generate_surrogate(kind: Column, value: Column, draw: KeyedRandom) -> Column:
    """Return a surrogate for an entity's value."""
    cases = (
        when(kind == name, generator(value, draw))
        for name, generator in SURROGATE_GENERATORS.items()
    )
    return coalesce(*cases, _scramble_characters(value, draw))


def apply_original_format(kind: Column, body: Column, surrogate: Column) -> Column:
    """Format a surrogate with the separators and letter case of the original ``body``."""

    def format_char(segment: Column, char: Column) -> Column:
        separators = left(segment, length(segment) - 1)
        cased_char = when(segment != lower(segment), upper(char)).otherwise(char)
        return concat_ws("", separators, cased_char)

    segments = regexp_extract_all(body, lit(r"\G[^\p{L}\p{N}]*+[\p{L}\p{N}]"), 0)
    suffix = reverse(regexp_extract(reverse(body), r"^[^\p{L}\p{N}]*", 0))
    formatted = concat_ws(
        "", zip_with(segments, split(surrogate, ""), format_char), suffix
    )
    return when(kind.isin("ip_address", "given_name"), initcap(surrogate)).otherwise(
        formatted
    )
