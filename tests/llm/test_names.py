"""Test learning and replacing unlisted person names from context. All people are fictional."""

import random
import re

import pytest

from gridcast.llm.name_forms import (
    FEMALE,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    HAN_SURNAMES,
    MALE,
    SURROGATE_GIVEN_NAMES,
)
from gridcast.llm.names import learn_names
from gridcast.llm.surrogates import replace_entities
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_rows,
)

NAME_LIST_TEXT = (
    "Contact Priya Patel, Mohammed Hassan, Wei Zhang, Jessica Miller or Kevin Brown."
)
TITLED_NAMES_TEXT = "Mrs. Jessica Miller, Ms Siobhan Quill and Mr. Nikita Vale"
PARTIAL_MENTIONS_TEXT = (
    "The prize went to Priya Quayle. Quayle and Priya thanked Patel."
)
SINGLE_NAME_TEXT = "A portrait of Thandiwe Okoro"
CHINESE = "感谢王小明先生和李思女士。"
CHINESE_AGAIN = "昨天王小明来了。"
ARABIC = "وصلت السيدة مريم حداد في الصباح"
ARABIC_AGAIN = "كتاب مريم حداد"
TEXTS_WITHOUT_PERSON_NAMES = [
    "Contact Customer Care or ask Acme Corporation.",
    "Every customer deserves care, but few get it. But Globex said no.",
    "Santa Fe said so.",
    *(f"Day {day} in Santa Fe under the Apache License" for day in range(25)),
]

# Half of the generated sentences have no contextual cue that they mention a person.
TEMPLATES_WITH_CUES = (
    "Dear {},",
    "{} said so.",
    "Written by {}.",
    "We met {} there.",
    "{}, who left.",
)
TEMPLATES_WITHOUT_CUES = (
    "It belongs to {}.",
    "We saw {} there.",
    "({})",
    "{} is late.",
)


def generate_person_names(count: int) -> list[str]:
    rng = random.Random(3)
    syllables = "ka zu mi vo ra shi do pe lu xa".split()
    words = [
        "".join(rng.choices(syllables, k=5)).capitalize() for _ in range(2 * count)
    ]
    assert len(set(words)) == len(words)
    return [
        f"{given_name} {surname}"
        for given_name, surname in zip(words[::2], words[1::2])
    ]


PERSON_NAMES = generate_person_names(60)
PERSON_BY_SENTENCE = {
    f"{generate_text(20, i).strip(' ,.')}. {templates[i % len(templates)].format(person)}": person
    for templates in (TEMPLATES_WITH_CUES, TEMPLATES_WITHOUT_CUES)
    for i, person in enumerate(PERSON_NAMES)
}


@pytest.fixture(scope="module")
def docs(spark):
    non_latin_texts = CHINESE, CHINESE_AGAIN, ARABIC, ARABIC_AGAIN
    pathological_texts = (
        "A-" * 50_000,
        "Ab " * 50_000,
        "Contact " + "Priya Patel, " * 3000 + "Wei Zhang",
    )
    texts = [
        NAME_LIST_TEXT,
        TITLED_NAMES_TEXT,
        PARTIAL_MENTIONS_TEXT,
        SINGLE_NAME_TEXT,
        *non_latin_texts,
        *TEXTS_WITHOUT_PERSON_NAMES,
        *PERSON_BY_SENTENCE,
        *pathological_texts,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return make_documents_df(
        spark, [*rows, rows[0], {"text": PARTIAL_MENTIONS_TEXT}, *make_edge_case_rows()]
    )


@pytest.fixture(scope="module")
def rewritten(spark, docs):
    known_names_df = spark.sql(
        "SELECT * FROM VALUES ('Thandiwe', 'female'), (NULL, NULL) t(name, gender)"
    )
    rows = collect_rows(
        replace_entities(
            docs.withColumn("original", docs.text), "key", names=known_names_df
        )
    )
    assert len(rows) == docs.count()
    rows_by_text = {row["original"]: row for row in rows}
    assert all(row["text"] == rows_by_text[row["original"]]["text"] for row in rows)
    return rows_by_text


def get_surrogates(row: dict, kind: str) -> list[str]:
    return [
        surrogate["value"]
        for surrogate in row["surrogates"]
        if surrogate["kind"] == kind
    ]


def matches_name_group(name: str, *group: str) -> bool:
    return name in SURROGATE_GIVEN_NAMES[group].split() or name.endswith(
        GIVEN_NAME_ENDINGS[group]
    )


def test_learns_names_from_context_and_excludes_non_person_words(docs):
    learned_names = {
        name: (role, gender) for name, role, gender in learn_names(docs).collect()
    }
    assert learned_names["Priya"] == ("given_name", None) and learned_names[
        "Patel"
    ] == ("surname", None)
    assert (
        learned_names["Siobhan"]
        == learned_names["مريم"]
        == learned_names["李思"]
        == ("given_name", FEMALE)
    )
    assert learned_names["Nikita"] == learned_names["王小明"] == ("given_name", MALE)
    assert (
        not {"Customer", "Care", "Acme", "But", "Globex", "Santa", "Apache"}
        & learned_names.keys()
    )


def test_replaces_every_name_in_list_and_preserves_other_text(rewritten):
    row = rewritten[NAME_LIST_TEXT]
    full_names = map(
        " ".join,
        zip(
            get_surrogates(row, "given_name"),
            get_surrogates(row, "surname"),
            strict=True,
        ),
    )
    assert row["text"] == "Contact {}, {}, {}, {} or {}.".format(*full_names)
    assert set(re.findall(r"\w+", row["text"])) & set(
        re.findall(r"\w+", NAME_LIST_TEXT)
    ) == {"Contact", "or"}


def test_gender_is_resolved_from_names_table_then_titles_then_endings(rewritten):
    jessica, siobhan, nikita = get_surrogates(
        rewritten[TITLED_NAMES_TEXT], "given_name"
    )
    priya, *_, kevin = get_surrogates(rewritten[NAME_LIST_TEXT], "given_name")
    (thandiwe,) = get_surrogates(rewritten[SINGLE_NAME_TEXT], "given_name")
    assert all(
        matches_name_group(name, "Latin", FEMALE)
        for name in (jessica, siobhan, priya, thandiwe)
    )
    assert all(matches_name_group(name, "Latin", MALE) for name in (nikita, kevin))


def test_learned_name_gets_same_surrogate_across_documents(rewritten):
    priya, patel = (
        get_surrogates(rewritten[NAME_LIST_TEXT], kind)[0]
        for kind in ("given_name", "surname")
    )
    quayle = get_surrogates(rewritten[PARTIAL_MENTIONS_TEXT], "surname")[0]
    expected = (
        f"The prize went to {priya} {quayle}. {quayle} and {priya} thanked {patel}."
    )
    assert rewritten[PARTIAL_MENTIONS_TEXT]["text"] == expected and quayle != "Quayle"


def test_replaces_names_in_caseless_scripts(rewritten):
    (wang, li), (male_name, female_name) = (
        get_surrogates(rewritten[CHINESE], kind) for kind in ("surname", "given_name")
    )
    assert (
        rewritten[CHINESE]["text"]
        == f"感谢{wang}{male_name}先生和{li}{female_name}女士。"
    )
    assert rewritten[CHINESE_AGAIN]["text"] == f"昨天{wang}{male_name}来了。"
    assert {wang, li} <= set(HAN_SURNAMES) - {"王", "李"}
    assert matches_name_group(male_name, "Han", MALE) and matches_name_group(
        female_name, "Han", FEMALE
    )
    (given_name,), (surname,) = (
        get_surrogates(rewritten[ARABIC], kind) for kind in ("given_name", "surname")
    )
    assert (
        rewritten[ARABIC_AGAIN]["text"]
        == f"كتاب {given_name} {surname}"
        != ARABIC_AGAIN
    )
    assert matches_name_group(given_name, "Arabic", FEMALE)


def test_recall_on_unlisted_names(rewritten):
    surrogate_by_person = {}
    for sentence, person in PERSON_BY_SENTENCE.items():
        surrogate_name = " ".join(
            surrogate["value"] for surrogate in rewritten[sentence]["surrogates"]
        )
        assert rewritten[sentence]["text"] == sentence.replace(person, surrogate_name)
        assert surrogate_by_person.setdefault(person, surrogate_name) == surrogate_name
    words = " ".join(surrogate_by_person.values()).split()
    assert len(set(words)) == 2 * len(PERSON_NAMES)
    assert not set(words) & set(
        " ".join([*PERSON_NAMES, *GIVEN_NAMES.values()]).split()
    )


def test_texts_without_person_names_are_unchanged(rewritten):
    for text in [
        *TEXTS_WITHOUT_PERSON_NAMES,
        *(row["text"] for row in make_edge_case_rows()),
    ]:
        assert rewritten[text]["text"] == text
