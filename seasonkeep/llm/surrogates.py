"""Pseudonymise personal data with realistic surrogates, using only built-in Spark functions.

Each distinct entity in the corpus maps to one surrogate, derived by HMAC from a secret key. The
surrogate preserves the entity's kind, script, format and checksum validity, and a name's gender.
It is regenerated if it collides with a real entity or another surrogate. The mapping is therefore
one-to-one, and no real identifier in the corpus is substituted for another.
"""

import hashlib
import hmac
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from seasonkeep.errors import SeasonkeepError
from seasonkeep.functions.expressions import prevent_inlining
from seasonkeep.llm.corpus import keyed_texts, salted_join, join_doc_results
from seasonkeep.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    OTHER_NAME,
    by_kind,
    gender_vote,
    classify_mention,
    mention_pattern,
    split_mention,
    normalise_entity_value,
)
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.scratch import stored


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Maps each character pattern to its replacement alphabet; the first matching pattern is used.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ب", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "ह"),
    r"\p{IsHiragana}": _char_range("あ", "ん"),
    r"\p{IsKatakana}": _char_range("ア", "ン"),
    r"\p{IsHangul}": _char_range("가", "걿"),
    r"\p{IsHan}": _char_range("一", "乿"),
    ".": "bcdfghjklmnprstvwz",
}
# Name suffixes that indicate gender; they are preserved when preceded by a stem.
_GENDERED_ENDING = (
    "(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου|ska|ski|a|o|а|я)$"
)
# After this many collisions, assume the format's value space is exhausted and allow longer values.
_STRICT_ATTEMPTS = 6
_MAX_ATTEMPTS = 40


class SurrogatesExhaustedError(SeasonkeepError):
    """Raised when too few unused values remain to give each entity a unique surrogate."""


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, adding ``n_replaced`` and ``kinds``.

    See the ``entities`` module for what is detected. The result is deterministic for a given key
    and corpus. The key, and any query plan containing it, is as sensitive as the original texts.

    Texts without personal data, including null and empty ones, are unchanged. All rows are kept
    regardless of id, and duplicate rows get the same text. If entities collide on a surrogate, it
    is assigned to the smallest value. Other columns pass through; empty input gives empty output.
    """
    mentions = stored(find_mentions(docs), "mentions")
    gender = F.sum(gender_vote(col("parts.prefix"))).alias("gender")
    surrogates = assign_surrogates(mentions.groupBy("kind", "value").agg(gender), key)
    replacement = struct("number", _match_mention_format().alias("text"))
    replaced = salted_join(mentions, surrogates, "kind", "value").select(
        "doc", "kind", replacement.alias("replacement")
    )
    per_document = replaced.groupBy("doc").agg(
        sort_array(collect_list("replacement"))["text"].alias("replacements"),
        sort_array(collect_set("kind")).alias("kinds"),
    )
    return join_doc_results(
        docs, stored(per_document, "replacements"), _apply_replacements
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each mention's ``doc``, ordinal ``number``, ``kind``, ``parts`` and ``value``."""
    text = col("text")
    mention = col("mention")
    kind = col("kind")
    matches = posexplode(regexp_extract_all(text, mention_pattern(text), 0))
    return (
        keyed_texts(docs)
        .select("doc", matches.alias("number", "mention"))
        .distinct()
        .withColumn("kind", classify_mention(mention))
        .select("doc", "number", "kind", split_mention(mention, kind).alias("parts"))
        .withColumn("value", normalise_entity_value(col("parts.body"), kind))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return ``kind``, ``value`` and ``surrogate`` for distinct entities and all known given names.

    There are too few given names to avoid real ones, so they are permuted within script and gender.
    An entity's ``gender`` is positive if most of its titles are female, and negative if male.
    """
    spark = entities.sparkSession
    given_names = create_dataframe(
        spark, _permute_given_names(key), "kind string, value string, surrogate string"
    )
    pending = stored(entities.filter(col("kind") != GIVEN_NAME), "entities")
    reserved = pending.select("kind", "value").union(
        given_names.select(lit(OTHER_NAME), "value")
    )
    reserved = reserved.toDF("kind", "surrogate")
    assignments = [given_names]
    for attempt in range(_MAX_ATTEMPTS):
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        candidates = _propose_surrogates(pending, key, attempt).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        assignments.append(assigned := stored(assigned, "surrogates"))
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = stored(
            pending.join(assigned, ["kind", "value"], "left_anti"), "entities"
        )
    raise SurrogatesExhaustedError(
        f"{pending.count()} entities found no unused surrogate"
    )


def keyed_digest(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (lit(bytes(byte ^ pad for byte in secret)) for pad in (0x36, 0x5C))
    digest = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, digest), 256)


def _permute_given_names(key: str) -> list[tuple[str, str, str]]:
    """Map each name to the next in cyclic HMAC order, so that no name maps to itself."""
    rows = []
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        rows += [
            (GIVEN_NAME, *pair)
            for pair in zip(map(str.lower, ordered), [*ordered[1:], ordered[0]])
        ]
    return rows


def _propose_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate each entity's candidate ``surrogate`` for the given attempt."""
    kind = col("kind")
    value = col("value")
    randomised = col("drawn")
    extra_length = max(0, attempt - _STRICT_ATTEMPTS + 1)
    # Seed names from their stem so that the male and female forms of a surname stay related.
    name_stem, suffix = _split_stem_and_suffix(value, col("gender"))
    stem = by_kind(kind, {OTHER_NAME: name_stem}, value)
    seeded = entities.withColumns(
        {
            "seed": keyed_digest(key, concat_ws(":", lit(attempt), kind, stem)),
            "model": concat(stem, right(repeat(stem, extra_length), lit(extra_length))),
            "is_hex": kind.isin("secret", "ipv6", "mac") & value.rlike("^[0-9a-f]+$"),
        }
    )
    randomised_expr = array_join(
        transform(_characters(col("model")), _similar_character), ""
    )
    overrides = {
        OTHER_NAME: concat(randomised, suffix),
        "street": regexp_replace(randomised, r"(?<!\d)0", "1"),
        "card": _card_number(value, randomised),
        "iban": _iban(value, randomised),
        "ipv4": _ipv4_address(value, any_width=extra_length > 0),
    }
    return seeded.select("*", prevent_inlining(randomised_expr, "drawn")).select(
        "kind",
        "value",
        prevent_inlining(by_kind(kind, overrides, randomised), "surrogate"),
    )


def _split_stem_and_suffix(name: Column, gender: Column) -> tuple[Column, Column]:
    """Split a name into its stem and gendered suffix.

    Suffixes are unreliable in Latin script, so the gender implied by titles takes precedence there.
    """
    use_title_gender = (gender != 0) & name.rlike(r"^\p{IsLatin}")
    stem = when(use_title_gender, regexp_replace(name, "(?<=..)[aeiou]$", ""))
    suffix = when(use_title_gender, when(gender > 0, "a").otherwise("o"))
    return (
        stem.otherwise(regexp_replace(name, _GENDERED_ENDING, "")),
        suffix.otherwise(regexp_extract(name, _GENDERED_ENDING, 0)),
    )


def _characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _seeded_index(place: Column, num_options: Column) -> Column:
    return pmod(xxhash64("seed", place), num_options).cast("int")


def _similar_character(character: Column, place: Column) -> Column:
    alphabet = coalesce(
        when(col("is_hex") & character.between("a", "f"), "abcdef"),
        *(
            when(character.rlike(pattern), letters)
            for pattern, letters in _ALPHABETS.items()
        ),
    )
    return substring(alphabet, _seeded_index(place, length(alphabet)) + 1, 1)


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, place: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(_characters(reverse(number)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _card_number(value: Column, randomised: Column) -> Column:
    """Build a card number that preserves the original's leading network digit and Luhn validity."""
    body = concat(left(value, lit(1)), substring(randomised, 2, length(randomised) - 2))
    check_digit = pmod(
        _luhn_remainder(value) - _luhn_remainder(concat(body, lit("0"))), lit(10)
    )
    return concat(body, check_digit.cast("string"))


def _iban(value: Column, randomised: Column) -> Column:
    """Build an IBAN with the original country code and valid check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).try_cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    country = left(value, lit(2))
    account = substr(randomised, lit(5))
    remainder = aggregate(
        _characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _ipv4_address(value: Column, any_width: bool) -> Column:
    """Build a valid IPv4 address, preserving each octet's digit count unless ``any_width``."""
    min_values, num_options = (
        ([0] * 3, [256] * 3) if any_width else ([1, 10, 100], [9, 90, 155])
    )

    def generate_octet(original: Column, place: Column) -> Column:
        width_index = length(original) - 1
        octet = get(lit(min_values), width_index) + _seeded_index(
            place, get(lit(num_options), width_index)
        )
        return octet.cast("string")

    return array_join(transform(split(value, r"\."), generate_octet), ".")


def _match_mention_format() -> Column:
    """Format the surrogate with the original mention's separators and letter case."""
    surrogate = col("surrogate")

    def append_character(acc: Column, original: Column) -> Column:
        letter = substring(surrogate, acc["used"] + 1, 1)
        cased = when(original == lower(original), letter).otherwise(upper(letter))
        is_alnum = original.rlike(r"[\p{L}\p{N}]")
        return struct(
            concat(acc["text"], when(is_alnum, cased).otherwise(original)).alias(
                "text"
            ),
            (acc["used"] + is_alnum.cast("int")).alias("used"),
        )

    formatted = aggregate(
        _characters(col("parts.body")),
        struct(lit("").alias("text"), lit(0).alias("used")),
        append_character,
        lambda acc: concat(acc["text"], substr(surrogate, acc["used"] + 1)),
    )
    given_name = when(col("parts.body").rlike(r"\p{Ll}"), surrogate).otherwise(
        upper(surrogate)
    )
    body = by_kind(col("kind"), {"ipv4": surrogate, GIVEN_NAME: given_name}, formatted)
    return concat("parts.prefix", body, "parts.suffix")


def _apply_replacements(found: Column) -> dict[str, Column]:
    text = col("text")
    replacements = found["replacements"]
    segments = split(text, mention_pattern(text))
    interleaved = zip_with(
        segments,
        replacements,
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return {
        "text": when(replacements.isNotNull(), array_join(interleaved, "")).otherwise(
            text
        ),
        "n_replaced": coalesce(array_size(replacements), lit(0)).cast("long"),
        "kinds": coalesce(found["kinds"], array()),
    }
