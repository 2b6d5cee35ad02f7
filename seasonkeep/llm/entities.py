"""PII detection using Spark's built-in regular expression functions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

GIVEN_NAME = "given_name"
OTHER_NAME = "other_name"

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
        Hannah Isabel Jane Jennifer Julia Laura Linda Lisa Lucía Maria María Marie Mary Olivia
        Patricia Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Andreas Antonio Bob Carlos Charles Daniel David François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Paul
        Peter Pierre Richard Robert Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): """Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана
        Татьяна""".split(),
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Михаил Пётр
        Сергей""".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
# Honorifics, which signal that a name follows and are not replaced.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra Signora Госпожа".split()
MALE_TITLES = "Mr Herr Monsieur Señor Sr Signor Господин".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]

_KNOWN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Thai, Lao, kana, Han and Hangul, where no space separates a word from a number or an address.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}\x{AC00}-\x{D7A3}"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
_WORD_START = f"(?<!{_WORD_CHAR})"
_WORD_END = f"(?!{_WORD_CHAR})"
# No mention starts with a lower-case word followed by another word, so those positions are skipped.
_PLAIN_PROSE = r"\p{Ll}++ \p{L}"
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\.? )"
_NAME = r"\p{Lu}['’]?\p{L}{0,30}\p{Ll}(?:-\p{Lu}\p{Ll}{1,30})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"(?::\p{XDigit}{1,4})"
_SECRET_LABEL = (
    r"""(?:(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?|Bearer )"""
)
# API key prefixes of widely used services. Tokens in the second list may contain dashes.
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk-|[rs]k_live_"
_TOKEN_PREFIX = r"AIza|github_pat_|glpat-|sk-proj-|xox[abprs]-"
_KEY_BLOCK = "BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----"
# Street types that precede or follow the street name.
_STREET_PREFIX = "(?:Avenida|Calle|Piazza|Plaza|Rua) "
_STREET_SUFFIX = " (?:Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St)"


@dataclass(frozen=True)
class EntityFormat:
    """Regex definition of an entity type. ``prefix`` and ``suffix`` match non-identifying parts.

    ``before`` and ``after`` are lookarounds, for types that can only be detected from context.
    """

    pattern: str
    prefix: str = ""
    suffix: str = ""
    before: str = ""
    after: str = ""

    @property
    def in_context(self) -> str:
        """The full search pattern, including lookarounds."""
        return f"{self.before}(?:{self.pattern}){self.after}"


# If two formats match at the same position, the earlier one takes precedence.
ENTITY_FORMATS = {
    "email": EntityFormat(
        rf"(?:{_WORD_CHAR}[{_WORD_CHAR}._%+-]{{0,63}}+|\p{{Lo}}{{1,8}}+)@"
        rf"(?:[\p{{L}}\p{{N}}-]{{1,63}}\.){{1,8}}"
        rf"(?:[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]{{2,24}}|\p{{Lo}}{{2,3}})",
        suffix=r"\.\p{L}+",
    ),
    "secret": EntityFormat(
        rf"(?:{_KEY_PREFIX})[A-Za-z0-9]{{16,4096}}"
        rf"|{_SECRET_LABEL}?eyJ[\w-]{{8,4096}}(?:\.[\w-]{{8,4096}}){{2}}"
        rf"|(?:{_SECRET_LABEL}|{_TOKEN_PREFIX})(?=[A-Za-z/+_-]{{0,4095}}\d)[\w/+-]{{8,4096}}",
        prefix=f"{_SECRET_LABEL}?(?:{_TOKEN_PREFIX}|{_KEY_PREFIX}|eyJ)?",
    ),
    "iban": EntityFormat(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    "card": EntityFormat(
        r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    "ssn": EntityFormat(r"\d{3}-\d\d-\d{4}"),
    "ipv4": EntityFormat(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "ipv6": EntityFormat(
        rf"(?i:[23]\p{{XDigit}}{{3}}(?!::)|fd{_HEX_PAIR}|fe80)"
        rf"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})(?!\.\d)",
        prefix=r"\p{XDigit}{4}",
    ),
    "mac": EntityFormat(rf"{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})"),
    "phone": EntityFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
        r"|(?<!\d[.,:/-])0[1-9](?:\d{0,3}[ /-]\d{3,4} ?\d{3,4}|(?:[ .]\d\d){4})",
        prefix=r"\+(?:[17]|\d{2,3}(?=\D)|\d\d)|0",
    ),
    "street": EntityFormat(
        rf"\d{{1,5}}[A-Za-z]?(?: {_NAME}){{1,3}}{_STREET_SUFFIX}"
        rf"|{_STREET_PREFIX}{_NAME}(?: {_NAME}){{0,2}},? \d{{1,4}}(?![ .-]\d)",
        prefix=_STREET_PREFIX,
        suffix=f"(?:{_STREET_SUFFIX})?",
    ),
    "private_key": EntityFormat(
        rf"{_KEY_BLOCK}\s{{1,64}}+[A-Za-z0-9]{{3}}[A-Za-z0-9+/=\s]{{13,16384}}+-----END",
        prefix=_KEY_BLOCK,
        suffix="-----END",
    ),
    "login": EntityFormat(
        r"[A-Za-z0-9][\w.%+-]{0,63}+:[^\s@/{}<>]{1,128}+",
        before="(?<=://)",
        after="(?=@)",
    ),
}


def mention_pattern(text: Column) -> Column:
    """Build a per-row regular expression that matches every entity mention in ``text``.

    A name is recognised after a title or as a known given name with a surname. Its parts are then
    matched anywhere in that text, so that a later "Maria" or "LOPEZ" is found too. Titles before a
    full name become the prefix of its first part, since they may indicate its gender.
    """
    given_name = rf"(?:{'|'.join(_KNOWN_NAMES)}) "
    name_start = (
        rf"(?=\p{{Lu}}){_WORD_START}(?:{_TITLE}{{1,3}}|(?={given_name}{_NAME}))"
    )
    next_part = f" (?!{_TITLE}){_NAME}"
    full_name = rf"{name_start}({_NAME}(?:{next_part}){{0,2}}){_WORD_END}"
    names = array_join(regexp_extract_all(text, lit(full_name), 1), " ")
    parts = array_remove(array_distinct(split(names, " ")), "")
    # Sort descending so that a hyphenated name is tried before its first half.
    any_part = nullif(array_join(sort_array(parts, asc=False), "|"), lit(""))
    formats = lit("|".join(entity.in_context for entity in ENTITY_FORMATS.values()))
    title_prefix = rf"(?=\p{{Lu}})(?:{_TITLE}{{1,3}}(?={_NAME}{next_part}))?"
    alternatives = concat_ws(
        "|", formats, concat(lit(f"{title_prefix}(?iu:"), any_part, lit(")"))
    )
    return concat(
        lit(f"{_WORD_START}(?!{_PLAIN_PROSE})(?:"), alternatives, lit(f"){_WORD_END}")
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity type: a key of ``ENTITY_FORMATS``, ``GIVEN_NAME`` or ``OTHER_NAME``."""
    format_cases = [
        when(mention.rlike(f"^(?:{entity.pattern})$"), kind)
        for kind, entity in ENTITY_FORMATS.items()
    ]
    is_known = lower(substring_index(mention, " ", -1)).isin(
        [*map(str.lower, _KNOWN_NAMES)]
    )
    return coalesce(*format_cases, when(is_known, GIVEN_NAME), lit(OTHER_NAME))


def split_mention(mention: Column, kind: Column) -> Column:
    """Split a mention into a struct of ``prefix``, identifying ``body`` and ``suffix``."""

    def extract_parts(entity: EntityFormat) -> Column:
        pattern = f"(?s)^((?:{entity.prefix})?)(.*?)({entity.suffix})$"
        groups = enumerate(("prefix", "body", "suffix"), start=1)
        return struct(
            *(regexp_extract(mention, pattern, n).alias(name) for n, name in groups)
        )

    parts_by_kind = {
        name: extract_parts(entity) for name, entity in ENTITY_FORMATS.items()
    }
    return by_kind(
        kind, parts_by_kind, extract_parts(EntityFormat(_NAME, prefix=f"{_TITLE}+"))
    )


def gender_vote(prefix: Column) -> Column:
    """Return 1 if a mention's prefix has a female title, -1 for a male title, and otherwise 0."""
    words = split(prefix, r"\.? ")
    is_female, is_male = (
        arrays_overlap(words, lit(titles)) for titles in (FEMALE_TITLES, MALE_TITLES)
    )
    return is_female.cast("int") - is_male.cast("int")


def normalise_entity_value(body: Column, kind: Column) -> Column:
    """Normalise a mention to lower-case alphanumerics for entity matching. IPv4 is left as is."""
    normalised = regexp_replace(lower(body), r"[^\p{L}\p{N}]", "")
    return by_kind(kind, {"ipv4": body}, normalised)


def by_kind(kind: Column, cases: dict[str, Column], otherwise: Column) -> Column:
    """Select the value in ``cases`` for each row's ``kind``, falling back to ``otherwise``."""
    return coalesce(
        *(when(kind == name, value) for name, value in cases.items()), otherwise
    )
