"""Pseudonymise PII with format-preserving surrogates, using built-in Spark expressions.

A surrogate is a keyed function of the entity, so all mentions of an entity get the same value
without being co-located. Only distinct entities are shuffled, to check that no surrogate collides
with another surrogate or with a real value. The few that collide are retried with a new draw.

A large corpus contains every common given name and date of birth, leaving no unused values to
draw. These are permuted instead: names by a keyed cyclic permutation, and dates by shifting them
back a keyed number of days. Other given names get a name of the same script and gender from a
reserved list, falling back to a synthetic one.
"""

from functools import reduce
from hashlib import sha256
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import name_forms as forms
from gridcast.llm.columns import let, get_unused_column_names, with_struct_fields
from gridcast.llm.entities import NON_ENTITY, segment_text
from gridcast.llm.names import learn_names, names_by_text, merge_name_tables
from gridcast.llm.skew import skew_aware_lookup
from gridcast.operators.joins import union_all
from gridcast.workspace import materialise, tidy

MAX_DRAWS = 64

# Relax the format each time this many draws have collided, to enlarge the value space.
_DRAWS_PER_FORMAT = 6

# Number of draws from the real name lists before falling back to a synthetic name.
_REAL_NAME_DRAWS = 2

_COMMON_NAMES = " ".join(forms.GIVEN_NAMES.values()).split()

_ALPHANUMERIC = r"[\p{L}\p{N}]"
_NUMERIC_KINDS = ("phone", "card", "national_id")
_VARIABLE_LENGTH_KINDS = ("email", "secret", "street", "given_name", "surname")

_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")
_DATE_SHIFTS = range(30, 730)


def _codepoint_range(start: int, count: int) -> str:
    return "".join(map(chr, range(start, start + count)))


# Maps each character class regex to its replacement alphabet. The first match takes precedence.
_REPLACEMENT_ALPHABETS = {
    r"\p{N}": digits,
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    "[αεηιουωάέήίόύώ]": "αειου",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": _codepoint_range(0x0627, 20),
    r"\p{IsHebrew}": _codepoint_range(0x05D0, 27),
    r"\p{IsDevanagari}": _codepoint_range(0x0915, 20),
    r"\p{IsHiragana}": _codepoint_range(0x304B, 56),
    r"\p{IsKatakana}": _codepoint_range(0x30AB, 56),
    r"\p{IsHangul}": _codepoint_range(0xAC00, 200),
    r"\p{IsHan}": _codepoint_range(0x4E00, 200),
    ".": "bcdfghklmnprstvwz",
}


def _canonicalise_entity(kind: Column, value: Column) -> Column:
    """Normalise a value so that formatting variants of the same entity compare equal."""
    return (
        F.when(kind.isin(*_NUMERIC_KINDS), F.regexp_replace(value, r"\D", ""))
        .when(kind == "secret", value)
        .when(kind.isin("iban", "mac"), F.lower(F.regexp_replace(value, "[ :-]", "")))
        .otherwise(F.lower(value))
    )


def _build_entity_key(kind: Column, identity: Column) -> Column:
    """Hash an entity to a fixed-size join key, so that hot keys are safe to broadcast."""
    return F.sha2(F.concat_ws(":", kind, identity), 256)


def _draw_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(num_choices)).cast("int")


def _draw_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return F.substring(alphabet, 1 + _draw_index(seed, position, F.length(alphabet)), 1)


def _append_luhn_digit(body: Column) -> Column:
    """Append the Luhn check digit to an array of digits."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (2 - position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    total = F.aggregate(
        F.transform(F.reverse(body), weight_digit), F.lit(0), lambda acc, x: acc + x
    )
    return F.concat(body, F.array(F.pmod(-total, F.lit(10)).cast("string")))


def _build_iban(country: Column, body: Column) -> Column:
    """Build an IBAN character array from the country code, two mod-97 check digits and the body."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = (
        F.aggregate(F.concat(body, country), F.lit(0), update_remainder) * 100 % 97
    )
    return F.concat(country, F.split(F.format_string("%02d", 98 - remainder), ""), body)


def _randomize_characters(kind: Column, value: Column, seed: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same class, script and case."""
    is_code = kind.isin("secret", "ipv6", "mac")
    code_letters = F.when(value.rlike("^[0-9A-Fa-f:-]+$"), "abcdef").otherwise(
        ascii_lowercase
    )

    def replace_character(character: Column, position: Column) -> Column:
        code_case = F.when(is_code & character.rlike("[A-Za-z]"), code_letters)
        alphabet = reduce(
            lambda cases, item: cases.when(character.rlike(f"(?iu){item[0]}"), item[1]),
            _REPLACEMENT_ALPHABETS.items(),
            code_case.when((kind == "street") & (position == 0), digits[1:]),
        )
        replacement = let(
            alphabet, lambda chars: _draw_character(chars, seed, position)
        )
        is_uppercase = character.rlike(r"\p{Lu}")
        return let(
            replacement,
            lambda char: F.when(is_uppercase, F.upper(char)).otherwise(char),
        )

    def apply_check_digits(characters: Column) -> Column:
        # Preserve a card's first digit, which identifies the network, and an IBAN's country code.
        middle_digits = F.slice(characters, 2, F.size(characters) - 2)
        card = let(
            F.concat(F.array(F.substring(value, 1, 1)), middle_digits),
            _append_luhn_digit,
        )
        country = F.split(F.substring(value, 1, 2), "")
        iban = _build_iban(country, F.slice(characters, 5, F.size(characters)))
        return (
            F.when(kind == "card", card)
            .when(kind == "iban", iban)
            .otherwise(characters)
        )

    characters = F.transform(
        F.regexp_extract_all(value, F.lit(_ALPHANUMERIC), 0), replace_character
    )
    interleaved = F.zip_with(
        F.split(value, _ALPHANUMERIC),
        let(characters, apply_check_digits),
        lambda punctuation, character: F.concat_ws("", punctuation, character),
    )
    return F.array_join(interleaved, "")


def _surrogate_ipv4(value: Column, seed: Column, is_relaxed: Column) -> Column:
    """Generate an IPv4 address, preserving the digit count of each octet unless `is_relaxed`."""

    def replace_octet(octet: Column, position: Column) -> Column:
        return (
            F.when(is_relaxed, _draw_index(seed, position, 256))
            .when(F.length(octet) == 1, 1 + _draw_index(seed, position, 9))
            .when(F.length(octet) == 2, 10 + _draw_index(seed, position, 90))
            .otherwise(100 + _draw_index(seed, position, 155))
            .cast("string")
        )

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _lookup_by_script_and_gender(
    mapping: dict[tuple[str, str], str], name: Column, gender: Column
) -> Column:
    """Look up the entry for a name's script and gender, inferring a null gender from its suffix."""
    inferred_gender = F.when(name.rlike(forms.FEMALE_ENDING), forms.FEMALE).otherwise(
        forms.MALE
    )
    return let(
        F.coalesce(gender, inferred_gender),
        lambda resolved_gender: F.coalesce(
            *(
                F.when(
                    name.rlike(rf"^\p{{Is{script}}}")
                    & (resolved_gender == entry_gender),
                    entry,
                )
                for (script, entry_gender), entry in mapping.items()
            )
        ),
    )


def _surrogate_name(kind: Column, name: Column, gender: Column, seed: Column) -> Column:
    """Pick a listed surrogate for a given name or Chinese surname; return null for anything else."""
    choices = F.when(
        kind == "given_name",
        F.split(
            _lookup_by_script_and_gender(forms.SURROGATE_GIVEN_NAMES, name, gender), " "
        ),
    )
    is_chinese_surname = (kind == "surname") & name.rlike(r"^\p{IsHan}$")
    choices = choices.when(is_chinese_surname, F.split(F.lit(forms.HAN_SURNAMES), ""))
    return let(
        choices,
        lambda pool: F.get(pool, _draw_index(seed, F.lit(0), F.array_size(pool))),
    )


def _generate_surrogate(
    kind: Column, value: Column, draw: Column, gender: Column, key: str
) -> Column:
    """Generate an entity's surrogate for attempt number `draw`, formatted like this mention."""
    relaxation_level = F.floor(draw / _DRAWS_PER_FORMAT).cast("int")
    last_char_pattern = rf"{_ALPHANUMERIC}(?=[^\p{{L}}\p{{N}}]*$)"
    padded = F.regexp_replace(
        value, F.lit(last_char_pattern), F.repeat(F.lit("$0"), relaxation_level + 1)
    )
    template = F.when(kind.isin(*_VARIABLE_LENGTH_KINDS), padded).otherwise(value)

    def generate_from_seed(seed: Column) -> Column:
        suffix = F.when(
            kind == "given_name",
            _lookup_by_script_and_gender(forms.GIVEN_NAME_ENDINGS, value, gender),
        )
        return F.coalesce(
            F.when(kind == "ipv4", _surrogate_ipv4(value, seed, relaxation_level > 0)),
            F.when(draw < _REAL_NAME_DRAWS, _surrogate_name(kind, value, gender, seed)),
            F.concat_ws(
                "",
                let(template, lambda source: _randomize_characters(kind, source, seed)),
                suffix,
            ),
        )

    seed_parts = (
        F.lit(key),
        kind,
        draw.cast("string"),
        _canonicalise_entity(kind, value),
    )
    return let(F.sha2(F.concat_ws("\n", *seed_parts), 256), generate_from_seed)


def _keyed_hash(key: str, value: object) -> bytes:
    return sha256(f"{key}\n{value}".encode()).digest()


def _given_name_mapping(key: str) -> Column:
    """Map common given names by a keyed cyclic permutation within each script and gender."""
    pairs = []
    for names in forms.GIVEN_NAMES.values():
        cycle = sorted(names.split(), key=lambda name: _keyed_hash(key, name))
        pairs += map(":".join, zip(map(str.lower, cycle), cycle[1:] + cycle[:1]))
    return F.str_to_map(F.lit(",".join(pairs)))


def _shift_date_back(value: Column, days: int) -> Column:
    """Subtract `days` from a date string, preserving its format; return null for invalid dates."""
    dates = {fmt: F.try_to_date(value, fmt) for fmt in _DATE_FORMATS}
    return F.coalesce(
        *(F.date_format(F.date_sub(date, days), fmt) for fmt, date in dates.items())
    )


def _is_valid_birth_date(kind: Column, value: Column) -> Column:
    return (kind == "birth_date") & _shift_date_back(value, 0).isNotNull()


def _resolve_surrogate_collisions(entities: DataFrame, key: str) -> DataFrame:
    """Build a `skew_aware_lookup` table of each entity's collision-free `draw` and its `gender`.

    A surrogate is rejected if it matches a real entity or has already been assigned. If several
    entities draw the same unused surrogate, it goes to the one whose `identity` sorts first.
    """
    kind, identity = F.col("kind"), F.col("identity")
    common_names = entities.sparkSession.range(1, numPartitions=1).select(
        F.lit("given_name").alias("kind"),
        F.explode(F.split(F.lower(F.lit(" ".join(_COMMON_NAMES))), " ")).alias(
            "surrogate"
        ),
    )
    reserved_dfs = [entities.select("kind", identity.alias("surrogate")), common_names]
    unresolved, attempt_dfs = entities, []
    surrogate = _generate_surrogate(kind, identity, F.col("draw"), F.col("gender"), key)
    for draw in range(MAX_DRAWS):
        candidates = materialise(
            unresolved.withColumn("draw", F.lit(draw)).withColumn(
                "surrogate",
                let(surrogate, lambda value: _canonicalise_entity(kind, value)),
            )
        )
        accepted = (
            candidates.groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
            .join(union_all(reserved_dfs), ["kind", "surrogate"], "left_anti")
        )
        unresolved = materialise(
            unresolved.join(accepted, ["kind", "identity"], "left_anti")
        )
        reserved_dfs.append(candidates.select("kind", "surrogate"))
        attempt_dfs.append(candidates)
        if unresolved.isEmpty():
            return materialise(
                union_all(attempt_dfs)
                .groupBy(_build_entity_key(kind, identity).alias("key"), "weight")
                .agg(F.max(F.struct("draw", "gender")).alias("value"))
            )
    raise RuntimeError(
        f"There are too many {unresolved.first().kind} values to keep them distinct"
    )


def _with_genders(entities: DataFrame, names: DataFrame) -> DataFrame:
    """Left join `gender` from the name table onto given-name entities."""
    identity = F.lower(F.regexp_replace("name", r"^\p{IsHan}(?=.)", "")).alias(
        "identity"
    )
    genders = (
        names.filter(F.col("gender").isin(forms.FEMALE, forms.MALE))
        .groupBy(identity)
        .agg(F.min("gender").alias("gender"))
        .withColumn("kind", F.lit("given_name"))
    )
    return entities.join(genders, ["kind", "identity"], "left")


def _replace_with_surrogates(segments: Column, draws: Column, key: str) -> Column:
    """Replace the value of each entity segment with its surrogate.

    The `draws` map contains only entities with a known gender or a nonzero draw.
    """
    given_name_map = _given_name_mapping(key)
    shift_days = min(_DATE_SHIFTS, key=lambda days: _keyed_hash(key, days))

    def replace_segment(segment: Column) -> Column:
        kind, value = segment["kind"], segment["value"]

        def generate_from_entry(entry: Column) -> Column:
            draw = F.coalesce(entry["draw"], F.lit(0))
            return _generate_surrogate(kind, value, draw, entry["gender"], key)

        surrogate = F.coalesce(
            F.when(kind == NON_ENTITY, value),
            F.when(
                kind == "given_name", F.try_element_at(given_name_map, F.lower(value))
            ),
            F.when(kind == "birth_date", _shift_date_back(value, shift_days)),
            let(
                F.try_element_at(
                    draws, _build_entity_key(kind, _canonicalise_entity(kind, value))
                ),
                generate_from_entry,
            ),
        )
        return F.struct(kind.alias("kind"), surrogate.alias("value"))

    return F.transform(segments, replace_segment)


def _filter_entity_segments(segments: Column) -> Column:
    return F.filter(segments, lambda segment: segment["kind"] != NON_ENTITY)


@tidy
def replace_entities(
    docs: DataFrame,
    key: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    names: DataFrame | None = None,
) -> DataFrame:
    """Replace PII in each full text and add `surrogates`, the `kind` and `value` of each replacement.

    Covers email, street, IP and MAC addresses; phone, card, account and national id numbers; dates
    of birth; credentials; and names. Surrogates preserve punctuation, length, case and script.
    Names keep their gender, dates remain valid, and cards and accounts get valid check digits. An
    entity gets the same surrogate in every document regardless of formatting, and distinct entities
    get distinct surrogates.

    Names are learned from `docs` by `names.learn_names`. The optional `names` table supplements
    them and takes precedence on conflicts.

    Keep `key` secret, including from anyone who can read query plans. If omitted, it is derived
    from the full set of entities, so reproducing a run requires access to them. Surrogates are
    consistent across batches, apart from collisions, only if the batches use the same key.

    Text that is null, empty or free of entities is unchanged and has no surrogates. Ids may be null
    or duplicated, and duplicate rows get identical output. An existing `surrogates` column is
    overwritten.
    """
    kind, identity = F.col("kind"), F.col("identity")
    temp_cols = get_unused_column_names(docs, "doc_id", "content", "known", "draws")
    join_id, text_hash, known_names, draws = map(F.col, temp_cols)
    join_condition = F.col(doc_id).eqNullSafe(join_id) & (F.xxhash64(text) == text_hash)

    learned_names = learn_names(docs, text=text)
    names = (
        learned_names
        if names is None
        else materialise(merge_name_tables(learned_names, names))
    )
    doc_names = names_by_text(docs, names, doc_id, text)
    doc_entities = materialise(
        docs.join(doc_names.toDF(*temp_cols[:3]), join_condition, "left")
        .select(
            doc_id,
            F.xxhash64(text),
            known_names,
            _filter_entity_segments(segment_text(F.col(text), known_names)),
        )
        .toDF("doc_id", "content", "known", "entities")
    )
    mentions = doc_entities.select(
        "doc_id", "content", "known", F.posexplode("entities")
    ).select(
        "doc_id",
        "content",
        F.when(F.col("pos") == 0, F.col("known")).alias("known"),
        "col.kind",
        _canonicalise_entity(F.col("col.kind"), F.col("col.value")).alias("identity"),
    )
    mention_counts = mentions.groupBy("kind", "identity").agg(
        F.count("*").alias("weight")
    )
    entities = materialise(_with_genders(mention_counts, names))
    is_common_name = (kind == "given_name") & identity.isin(
        list(map(str.lower, _COMMON_NAMES))
    )
    entities_to_draw = entities.filter(
        ~is_common_name & ~_is_valid_birth_date(kind, identity)
    )
    if key is None:
        digests = (
            F.bit_xor(F.xxhash64(F.lit(seed), kind, identity)) for seed in range(2)
        )
        key = str(tuple(entities.agg(*digests).first()))
    entity_key = _build_entity_key(kind, identity)
    has_override = (F.col("final.draw") > 0) | F.isnotnull("final.gender")
    overrides = F.map_from_entries(
        F.collect_set(F.when(has_override, F.struct(entity_key, "final")))
    )
    row_key = F.struct("doc_id", "content")
    affected_docs = materialise(
        skew_aware_lookup(
            mentions,
            entity_key,
            _resolve_surrogate_collisions(entities_to_draw, key),
            "final",
            row_key,
        )
        .groupBy("doc_id", "content")
        .agg(
            F.first("known", ignorenulls=True).alias("known"), overrides.alias("draws")
        )
    )

    def build_output(segments: Column) -> Column:
        new_text = F.coalesce(F.array_join(segments["value"], ""), F.col(text))
        surrogates = F.coalesce(_filter_entity_segments(segments), F.array())
        return F.struct(new_text.alias(text), surrogates.alias("surrogates"))

    replaced_segments = F.when(
        draws.isNotNull(),
        _replace_with_surrogates(segment_text(F.col(text), known_names), draws, key),
    )
    joined = docs.join(affected_docs.toDF(*temp_cols), join_condition, "left")
    return with_struct_fields(joined, let(replaced_segments, build_output)).drop(
        *temp_cols
    )
