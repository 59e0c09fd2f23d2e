"""Learn which words in a corpus are personal names, using built-in Spark expressions.

Candidates come from context cues: "Mrs. ...", "contact ...", "... said". Corpus-wide frequencies
then filter out common words, which often appear in lowercase, and names of places and things, which
rarely appear in such contexts. The result is a table applied via a join, so it can be any size.

A *name table* has the columns `name`, `role` (`given_name` or `surname`) and `gender` (`female`,
`male` or null). A row with a null role only provides a gender. Chinese given names are stored with
the surname as a prefix, because on their own they are indistinguishable from ordinary text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import name_forms as forms
from gridcast.llm.columns import let
from gridcast.llm.entities import KNOWN_NAMES_SCHEMA
from gridcast.llm.skew import skew_aware_lookup
from gridcast.workspace import materialise, tidy

NAME_COLUMNS = ("name", "role", "gender")

_MAX_UNLISTED_ROWS = 1000

# Context cues that precede or follow a personal name.
_NAME_PREFIX_CUE = (
    r"(?iu:contact|dear|hello|ask|call|met|thanks(?: to)?|signed|according to|name is"
    r"|(?:written|posted|reviewed|edited|signed) by|(?:name|author|attn|from|to|cc):"
    r"|(?:regards|sincerely),|kontakt|liebe[r]?|contactez|ch[eè]re?|estimad[oa]|уважаем(?:ый|ая))"
    r":?\s++"
)
_NAME_SUFFIX_CUE = (
    r"(?: (?:said|says|wrote|told|asked|replied|explained|married|died|was born|sagte|schrieb"
    r"|a dit|a déclaré|dijo|сказала?)(?!\p{L})|, (?:who|aged) | [<(][\w.+-]++@)"
)
_CONJUNCTION = "(?:,? (?:and|or|und|oder|et|ou|y|и|&) |, )"

# Words that indicate an organisation or place name.
_NON_PERSON_WORD = (
    r"(?:Bank|Company|Corp|Corporation|Council|Department|Foundation|Group|Inc|Institute|Ltd"
    r"|Ministry|Road|Services?|Street|Support|Team|University)(?!\p{L})"
)

_NAME_PART = f"(?!{forms.TITLE}|{_NON_PERSON_WORD}){forms.CAPITALISED_WORD}"
_TWO_PART_NAME = rf"{_NAME_PART} (?:\p{{Lu}}\. )?{_NAME_PART}"
_FULL_NAME = rf"{_TWO_PART_NAME}(?: {_NAME_PART})?+(?! \p{{Lu}}\p{{Ll}})"
_HAN_NAME = f"[{forms.HAN_SURNAMES}]{forms.HAN_GIVEN_NAME}"
_WORD_START = r"(?<![\p{L}\p{N}])(?<!\p{L}[-'’])"

_MENTION_PATTERN = (
    f"{_WORD_START}(?:{forms.TITLE}{_TWO_PART_NAME}|{_NAME_PREFIX_CUE}{_FULL_NAME}(?:{_CONJUNCTION}{_FULL_NAME})*+"
    f"|{_TWO_PART_NAME}(?={_NAME_SUFFIX_CUE})|{forms.ARABIC_TITLE}{forms.ARABIC_WORD}(?: {forms.ARABIC_WORD})?)"
    rf"|(?=[\u4E00-\u9FFF])(?:{_HAN_NAME}{forms.HAN_TITLE}|{forms.HAN_LABEL}{_HAN_NAME})"
)
_MENTION_CONTEXT_PATTERN = f"^(?:{forms.TITLE}|{_NAME_PREFIX_CUE}|{forms.ARABIC_TITLE}|{forms.HAN_LABEL})|{forms.HAN_TITLE}$"

# Cheap prefilter that skips most texts; every mention contains a match for it.
_NAME_PREFILTER_PATTERN = r"[\u0621-\u064A\u4E00-\u9FFF]|(?<!\p{L})\p{Lu}\p{L}*+ \p{Lu}"

# A standalone lowercase word, i.e. not part of a URL or email address.
_LOWERCASE_WORD_PATTERN = r"(?<!\S)\p{Ll}++(?=[,.;:!?]?(?!\S))"


def _extract_distinct_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), group))


def _extract_candidate_names(text: Column) -> Column:
    """Extract the distinct words in a text that could appear in a name table."""
    han_patterns = (
        rf"(?=([{forms.HAN_SURNAMES}]\p{{IsHan}}{{{length}}}))" for length in (1, 2)
    )
    han_names = F.concat(
        *(_extract_distinct_matches(text, pattern, 1) for pattern in han_patterns)
    )
    return F.concat(
        _extract_distinct_matches(
            text, f"{_WORD_START}(?:{forms.CAPITALISED_WORD}|{forms.ARABIC_WORD})"
        ),
        F.when(text.rlike(r"[\u4E00-\u9FFF]"), han_names).otherwise(F.array()),
    )


def _parse_mention(mention: Column) -> Column:
    """Parse a mention into one struct per name word.

    The fields are `name`, `role`, `gender` and `first` (the first word of the full name).
    """
    title_gender = F.when(mention.rlike(forms.FEMALE_TITLE), forms.FEMALE).when(
        mention.rlike(forms.MALE_TITLE), forms.MALE
    )

    def parse_name(words: Column, gender: Column) -> Column:
        def parse_word(word: Column, index: Column) -> Column:
            is_surname = (index > 0) & (index == F.size(words) - 1)
            return F.struct(
                word.alias("name"),
                F.when(is_surname, "surname").otherwise("given_name").alias("role"),
                F.when(~is_surname, gender).alias("gender"),
                words[0].alias("first"),
            )

        return F.transform(words, parse_word)

    full_names = F.split(
        F.regexp_replace(mention, _MENTION_CONTEXT_PATTERN, ""), _CONJUNCTION
    )
    names = F.transform(
        full_names, lambda full_name: F.split(full_name, r" (?:\p{Lu}\. )?")
    )
    return let(
        title_gender,
        lambda gender: F.flatten(
            F.transform(names, lambda words: parse_name(words, gender))
        ),
    )


def _majority_vote(column: str, value_a: str, value_b: str, tie: str | None) -> Column:
    def count_votes(value: str) -> Column:
        return F.sum(F.when(F.col(column) == value, F.col("count")).otherwise(0))

    margin = count_votes(value_a) - count_votes(value_b)
    return (
        F.when(margin > 0, value_a)
        .when(margin < 0, value_b)
        .when(count_votes(value_a) > 0, tie)
        .alias(column)
    )


@tidy
def learn_names(
    docs: DataFrame,
    min_share: float = 0.05,
    max_lower_case: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Learn a name table from the full text of every document.

    A word is a name if at least `min_share` of the documents containing it use it for a person, and
    at most `max_lower_case` times as many contain it in lowercase. The first word of its full name
    must pass the same checks. Role and gender are chosen by majority vote; ties resolve to
    `given_name` and a null gender.

    Null and empty texts are ignored, duplicate rows each count, and empty input gives empty output.
    """
    texts_df = docs.select(F.col(text).alias("text"))
    text_col = F.col("text")
    mentions = F.when(
        text_col.rlike(_NAME_PREFILTER_PATTERN),
        _extract_distinct_matches(text_col, _MENTION_PATTERN),
    )
    candidates_df = materialise(
        texts_df.select(
            F.inline_outer(
                F.array_distinct(F.flatten(F.transform(mentions, _parse_mention)))
            )
        )
        .filter(F.isnotnull("name"))
        .groupBy(*NAME_COLUMNS, "first")
        .count()
    )
    if candidates_df.isEmpty():
        return candidates_df.select(*NAME_COLUMNS)
    words = F.concat(
        _extract_candidate_names(text_col),
        _extract_distinct_matches(text_col, _LOWERCASE_WORD_PATTERN),
    )
    doc_freq_df = (
        texts_df.select(F.explode_outer(words).alias("word")).groupBy("word").count()
    )
    is_exact_match = F.col("word") == F.col("name")
    exact_count = F.sum(F.when(is_exact_match, F.col("count")).otherwise(0))
    lowercase_count = F.sum(F.when(~is_exact_match, F.col("count")).otherwise(0))
    meets_min_share = F.first("personal") >= min_share * exact_count
    checks_df = materialise(
        candidates_df.groupBy("name")
        .agg(F.sum("count").alias("personal"))
        .withColumn(
            "word", F.explode(F.array_distinct(F.array("name", F.lower("name"))))
        )
        .join(doc_freq_df, "word")
        .groupBy("name")
        .agg(
            (meets_min_share & (lowercase_count <= max_lower_case * exact_count)).alias(
                "passes"
            )
        )
    )
    return materialise(
        candidates_df.join(checks_df, "name", "left")
        .join(checks_df.toDF("first", "first_passes"), "first", "left")
        .withColumn(
            "role", F.when(F.col("passes") & F.col("first_passes"), F.col("role"))
        )
        .groupBy("name")
        .agg(
            _majority_vote("role", "given_name", "surname", tie="given_name"),
            _majority_vote("gender", forms.FEMALE, forms.MALE, tie=None),
        )
        .dropna("all", subset=["role", "gender"])
    )


def merge_name_tables(learned_names: DataFrame, names: DataFrame) -> DataFrame:
    """Merge two name tables, giving precedence to non-null values from `names`.

    In `names`, a missing `role` column defaults to `given_name` and a missing `gender` to null.
    """
    defaults = {"role": F.lit("given_name"), "gender": F.lit(None).cast("string")}
    overrides_df = names.withColumns(
        {c: defaults[c] for c in defaults.keys() - names.columns}
    )
    combined_df = overrides_df.select(*NAME_COLUMNS, F.lit(True).alias("stated")).union(
        learned_names.select(*NAME_COLUMNS, F.lit(False))
    )
    agg_exprs = (
        F.coalesce(F.min(F.when(F.col("stated"), F.col(c))), F.min(c)) for c in defaults
    )
    return (
        combined_df.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(*agg_exprs)
        .toDF(*NAME_COLUMNS)
    )


@tidy
def names_by_text(
    docs: DataFrame, names: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Look up the name table entries that occur in each text.

    Returns `doc_id`, `content` (the text hash) and `known` (the matching entries). Texts with no
    matches are omitted.
    """
    if names.filter(F.isnotnull("role")).isEmpty():
        schema_df = docs.select(
            doc_id, F.xxhash64(text), F.lit(None).cast(KNOWN_NAMES_SCHEMA)
        )
        return schema_df.filter(F.lit(False)).toDF("doc_id", "content", "known")
    candidates_df = materialise(
        docs.select(
            doc_id,
            F.xxhash64(text),
            F.explode_outer(_extract_candidate_names(F.col(text))),
        )
        .toDF("doc_id", "content", "name")
        .filter(F.isnotnull("name"))
    )
    # Keep frequent non-name words in the lookup too, or these hot keys would skew a single task.
    lookup_df = materialise(
        candidates_df.groupBy("name")
        .count()
        .join(names, "name", "left")
        .filter(F.isnotnull("role") | (F.col("count") > _MAX_UNLISTED_ROWS))
        .selectExpr("name AS key", "count AS weight", "role AS value")
    )
    return materialise(
        skew_aware_lookup(
            candidates_df,
            F.col("name"),
            lookup_df,
            "role",
            F.struct("doc_id", "content"),
        )
        .filter(F.isnotnull("role"))
        .groupBy("doc_id", "content")
        .agg(F.collect_set(F.struct("name", "role")).alias("known"))
    )
