"""Detect personally identifiable information (PII) and credentials with built-in Spark expressions.

A single regular expression splits a text into *segments*: structs of `kind` and `value` whose
values concatenate to the original text. Ordinary text has the kind `NON_ENTITY`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.llm.columns import let
from gridcast.llm.name_forms import (
    ARABIC_TITLE,
    ARABIC_WORD,
    CAPITALISED_WORD,
    GIVEN_NAMES,
    HAN_GIVEN_NAME,
    HAN_LABEL,
    HAN_SURNAMES,
    HAN_TITLE,
    SURNAME_ENDING,
    TITLE,
)

NON_ENTITY = ""

KNOWN_NAMES_SCHEMA = "array<struct<name: string, role: string>>"

# Country codes of common IBANs (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}

# Keywords that precede a date of birth, and suffixes that end a street name.
_BIRTH_DATE_PREFIX = "(?i:born(?: on)?|birthday|date of birth|dob):? "
_STREET_SUFFIX = (
    r"(?:Avenue|Boulevard|Drive|Lane|Road|Street)(?!\p{L})|(?:Ave|Blvd|Rd|St)\."
)

# Keywords that precede a phone number.
_PHONE_PREFIX = r"(?i:tel|telephone|phone|mobile|fax)[.:]{0,2} "

# Never matches. Marks where each text's known given names are substituted into the pattern.
_KNOWN_GIVEN_NAME_PLACEHOLDER = "(?!)"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_END = r"(?!\p{L}|[-'’]\p{Lu})"
_GIVEN_NAME_GROUP = (
    "given_name",
    "|".join([*" ".join(GIVEN_NAMES.values()).split(), _KNOWN_GIVEN_NAME_PLACEHOLDER]),
)
_SURNAME_GROUPS = [
    ("surname", r"\p{Lu}[\p{L}'’-]*?\p{L}"),
    (NON_ENTITY, SURNAME_ENDING + _NAME_END),
]
_HAN_SURNAME_GROUP = ("surname", f"[{HAN_SURNAMES}]")
_SPACE = (NON_ENTITY, " ")
_INITIAL = (NON_ENTITY, r" (?:\p{Lu}\. )?")
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_IPV6_PATTERN = f"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}|{_HEX}:(?::{_HEX}){{2,6}}"
_LABEL = r"[\p{L}\p{N}-]++\."
_LAST_LABEL = r"\p{L}{2}"
_DOMAIN_PATTERN = f"(?:(?:{_LABEL}(?!{_LAST_LABEL}))*+{_LABEL})++"
_CARD_PATTERN = r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_MAC_PATTERN = "|".join(
    f"[0-9A-Fa-f]{{2}}(?:{separator}[0-9A-Fa-f]{{2}}){{5}}" for separator in ":-"
)
_DATE_PATTERN = r"[12]\d{3}-\d\d-\d\d|\d\d[./]\d\d[./][12]\d{3}"
_SECRET_NAME_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?"
)
_SECRET_VALUE_PATTERN = r"(?=[^\s\"',;]*?[\p{L}\p{N}])[^\s\"',;]{6,}"

# Each rule lists the (kind, pattern) pairs of consecutive segments and matches at a word start.
# Rules are grouped under a cheap lookahead, and the first matching rule takes precedence.
_RULES = {
    r"[^\s@]{1,64}+\S": [
        [
            # Scan for a distant @ only from the start of the local part, to avoid repeated scans.
            (NON_ENTITY, r"(?=[^\s@]{1,64}+@)|(?<![._%+-])[._%+-]*+"),
            ("email", r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@" + _DOMAIN_PATTERN),
            (NON_ENTITY, r"\p{L}++"),
        ],
    ],
    r"[\d+(]": [
        [("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)")],
        [("card", rf"(?<!\d\.)(?:{_CARD_PATTERN}){_END}")],
        [("national_id", rf"\d{{3}}-\d\d-\d{{4}}{_END}")],
        [
            (NON_ENTITY, r"(?:\+?1[ .-]?)?"),
            ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
        ],
        [
            (NON_ENTITY, r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"),
            ("phone", r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}(?!\d)"),
        ],
        [
            ("street", r"[1-9]\d{0,4}(?: \p{Lu}\p{Ll}++){1,3}"),
            _SPACE,
            (NON_ENTITY, _STREET_SUFFIX),
        ],
    ],
    "[0-9A-Fa-f]{1,4}+[:-]": [
        [("ipv6", f"(?:{_IPV6_PATTERN}){_END}")],
        [("mac", f"(?:{_MAC_PATTERN}){_END}")],
    ],
    r"[A-Z]{2}\d": [[("iban", f"(?:{_IBAN_PATTERN}){_END}")]],
    "[FMPTfmpt][AEHOaeho]": [
        [(NON_ENTITY, _PHONE_PREFIX), ("phone", rf"\d{{7,12}}{_END}")]
    ],
    "[BDbd]": [
        [(NON_ENTITY, _BIRTH_DATE_PREFIX), ("birth_date", f"(?:{_DATE_PATTERN}){_END}")]
    ],
    r"[\w\"'-]{3,11}+ *+[=:]": [
        [
            (
                NON_ENTITY,
                _SECRET_NAME_PATTERN + r" *(?:= *[\"']?|: *(?:[\"']|(?=\S*\d)))",
            ),
            ("secret", _SECRET_VALUE_PATTERN),
        ],
    ],
    "[ABgsx]": [
        [
            (NON_ENTITY, r"BEGIN (?:[A-Z]++ )?PRIVATE KEY-----\s*+"),
            ("secret", r"[A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]++)*+"),
        ],
        [(NON_ENTITY, "AKIA|ASIA"), ("secret", f"[A-Z0-9]{{16}}{_END}")],
        [
            (NON_ENTITY, "gh[pousr]_|sk[-_](?:live_|test_)?|xox[abprs]-|Bearer "),
            ("secret", r"[A-Za-z0-9][\w.-]{18,}\w"),
        ],
    ],
    r"[\p{Lu}г]\p{L}*+(?:[-'’]\p{L}++){0,3}+\.? \p{Lu}": [
        [
            (NON_ENTITY, f"(?:{TITLE})?"),
            _GIVEN_NAME_GROUP,
            _SPACE,
            _GIVEN_NAME_GROUP,
            _SPACE,
            *_SURNAME_GROUPS,
        ],
        [(NON_ENTITY, f"(?:{TITLE})?"), _GIVEN_NAME_GROUP, _INITIAL, *_SURNAME_GROUPS],
        [
            (NON_ENTITY, TITLE),
            ("given_name", f"(?!{TITLE}){CAPITALISED_WORD}"),
            _INITIAL,
            *_SURNAME_GROUPS,
        ],
        [
            (NON_ENTITY, f"{TITLE}(?!{TITLE})"),
            *_SURNAME_GROUPS,
            _SPACE,
            *_SURNAME_GROUPS,
        ],
        [(NON_ENTITY, f"{TITLE}(?!{TITLE})"), *_SURNAME_GROUPS],
    ],
    "ال": [
        [
            (NON_ENTITY, ARABIC_TITLE),
            ("given_name", ARABIC_WORD),
            _SPACE,
            ("surname", ARABIC_WORD),
        ],
        [(NON_ENTITY, ARABIC_TITLE), ("given_name", ARABIC_WORD)],
    ],
}

# Chinese has no spaces between words, so these rules may match at any position.
_UNSPACED_RULES = {
    r"[\u4E00-\u9FFF]": [
        [
            _HAN_SURNAME_GROUP,
            ("given_name", f"(?:{HAN_GIVEN_NAME})?"),
            (NON_ENTITY, HAN_TITLE),
        ],
        [(NON_ENTITY, HAN_LABEL), _HAN_SURNAME_GROUP, ("given_name", HAN_GIVEN_NAME)],
        [_HAN_SURNAME_GROUP, ("given_name", _KNOWN_GIVEN_NAME_PLACEHOLDER)],
    ],
}


def _build_rules_pattern(rules_by_lookahead: dict[str, list]) -> str:
    def build_rule_pattern(rule: list) -> str:
        return "".join(f"({part})" for _, part in rule)

    return "|".join(
        f"(?={lookahead})(?:{'|'.join(map(build_rule_pattern, rules))})"
        for lookahead, rules in rules_by_lookahead.items()
    )


_ENTITY_PATTERN = f"{_START}(?:{_build_rules_pattern(_RULES)})|{_build_rules_pattern(_UNSPACED_RULES)}"
_GROUP_KINDS = [
    kind
    for rules in (_RULES | _UNSPACED_RULES).values()
    for rule in rules
    for kind, _ in rule
]

# Temporary delimiter for splitting a text. Unicode reserves these noncharacters for internal use.
_SEGMENT_DELIMITER = "\ufdd0\ufdef\ufdd7\ufde3\ufdd1\ufde9"


def _split_by_groups(text: Column, pattern: Column, kinds: list[str]) -> Column:
    """Split a text into segments in one pass, labelling each capture group with its kind."""
    replacement = "".join(
        f"{_SEGMENT_DELIMITER}{kind}:${group}" for group, kind in enumerate(kinds, 1)
    )
    # Escape any delimiter already in the text by inserting a segment boundary inside it.
    escaped = F.replace(
        text,
        F.lit(_SEGMENT_DELIMITER),
        F.lit(f"{_SEGMENT_DELIMITER[0]}{_SEGMENT_DELIMITER}:{_SEGMENT_DELIMITER[1:]}"),
    )
    delimited = F.regexp_replace(
        escaped, pattern, F.lit(f"{replacement}{_SEGMENT_DELIMITER}:")
    )

    def parse_segment(part: Column) -> Column:
        kind = F.substring_index(part, ":", 1)
        return F.struct(
            kind.alias("kind"), F.substr(part, F.length(kind) + 2).alias("value")
        )

    parts = F.split(F.concat(F.lit(":"), delimited), _SEGMENT_DELIMITER)
    return F.filter(
        F.transform(parts, parse_segment), lambda segment: segment["value"] != ""
    )


def _build_alternation(words: Column) -> Column:
    """Build a regex alternation of `words`, ordered so that each word precedes its prefixes."""
    return F.concat_ws(
        "|", F.lit("(?!)"), F.sort_array(F.array_distinct(words), asc=False)
    )


def segment_text(text: Column, known_names: Column | None = None) -> Column:
    """Split a text into entity and non-entity segments. Return null for null input.

    A name is detected by a title, or as a common or known given name followed by a capitalised
    word. A second pass then detects its parts anywhere else in the same text, along with known
    surnames and unformatted occurrences of detected phone numbers. `known_names` is an array of
    `name` and `role` structs, or null.
    """
    if known_names is None:
        known_names = F.lit(None).cast(KNOWN_NAMES_SCHEMA)

    def get_known_names(role: str) -> Column:
        return F.coalesce(
            F.filter(known_names, lambda entry: entry["role"] == role)["name"],
            F.array(),
        )

    def add_standalone_mentions(segments: Column) -> Column:
        def get_detected_values(kind: str) -> Column:
            return F.filter(segments, lambda segment: segment["kind"] == kind)["value"]

        def remove_pattern(words: Column, pattern: str) -> Column:
            return F.transform(words, lambda word: F.regexp_replace(word, pattern, ""))

        # Arabic has no capitalisation to identify the next word, so match known given names alone.
        arabic_names = F.filter(
            get_known_names("given_name"), lambda name: name.rlike(r"^\p{IsArabic}")
        )
        given_names = F.concat(get_detected_values("given_name"), arabic_names)
        surname_stems = remove_pattern(
            get_known_names("surname"), f"(?<=..){SURNAME_ENDING}$"
        )
        surnames = F.concat(get_detected_values("surname"), surname_stems)
        digit_runs = F.regexp_extract_all(text, F.lit(r"\d{7,}+"), 0)
        unformatted_phones = F.array_intersect(
            remove_pattern(get_detected_values("phone"), r"\D"), digit_runs
        )
        phones = F.when(
            F.array_contains(segments["kind"], "phone"), unformatted_phones
        ).otherwise(F.array())
        extended_pattern = F.concat(
            pattern,
            F.lit(rf"|{_START}(?!\p{{Ll}})(?:("),
            _build_alternation(given_names),
            F.lit(f"){_NAME_END}|("),
            _build_alternation(surnames),
            F.lit(f")(?={SURNAME_ENDING}{_NAME_END})|("),
            _build_alternation(phones),
            F.lit(f"){_END})"),
        )
        second_pass = _split_by_groups(
            text, extended_pattern, [*_GROUP_KINDS, "given_name", "surname", "phone"]
        )
        return F.when(
            F.size(F.concat(given_names, surnames, phones)) > 0, second_pass
        ).otherwise(segments)

    def convert_han_surname_to_lookbehind(name: Column) -> Column:
        return F.regexp_replace(name, r"^\p{IsHan}(?=.)", "(?<=$0)")

    known_given_pattern = _build_alternation(
        F.transform(get_known_names("given_name"), convert_han_surname_to_lookbehind)
    )
    pattern = F.replace(
        F.lit(_ENTITY_PATTERN),
        F.lit(_KNOWN_GIVEN_NAME_PLACEHOLDER),
        known_given_pattern,
    )
    # Texts without known names share one compiled pattern.
    first_pass = F.when(
        known_names.isNull(),
        _split_by_groups(text, F.lit(_ENTITY_PATTERN), _GROUP_KINDS),
    )
    return let(
        first_pass.otherwise(_split_by_groups(text, pattern, _GROUP_KINDS)),
        add_standalone_mentions,
    )
