"""Tests that PII surrogates preserve type, format, gender, script, coreference and uniqueness.

All names, addresses, numbers and credentials in this module are synthetic test data.
"""

import random
import re

import pytest

from seismolake.llm.personal_data import GIVEN_NAMES
from seismolake.llm.surrogates import assign_surrogates, replace_personal_data
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import make_documents_df, random_text

PII_SAMPLES = {
    "email": "Jo.Doe7@mail.example.com",
    "phone": "+1 (202) 555-0143",
    "card": "4111 1111 1111 1111",
    "iban": "DE89 3704 0044 0532 0130 00",
    "national_id": "078-05-1120",
    "ip_address": "192.0.2.17",
    "secret": 'api_token = "0123456789abcdef0123456789abcdef01234567"',
}
PII_FREE_TEXT = (
    "On 2024-02-11, version 1.2.3 cost 1,250.00 in New York. "
    + random_text(random.Random(11), 9000)
)
TEXTS = {
    **{kind: f"see {mention}, then" for kind, mention in PII_SAMPLES.items()},
    "respelt": "jo.doe7@MAIL.example.com|202-555-0143|4111111111111111",
    "latin": "Mrs. Anna Quillfeather met Peter Quillfeather. Anna left, said Dr. Ostrander.",
    "cyrillic": "Ольга Выдумова и Иван Выдумов",
    "long": f"{PII_FREE_TEXT} {PII_SAMPLES['email']}",
    "clean": PII_FREE_TEXT,
    "empty": "",
    "null": None,
}


def to_format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


@pytest.fixture(scope="module")
def result(spark):
    doc_rows = [
        *TEXTS.items(),
        (None, TEXTS["card"]),
        (None, TEXTS["card"]),
        (None, TEXTS["phone"]),
    ]
    return replace_personal_data(
        make_documents_df(spark, doc_rows, "doc_id string, text string"), "secret"
    )


@pytest.fixture(scope="module")
def replaced(result):
    return rows(result)


@pytest.fixture(scope="module")
def texts(replaced):
    return {doc_id: text for doc_id, text, *_ in replaced}


@pytest.mark.parametrize("kind", PII_SAMPLES)
def test_replaces_pii_and_preserves_format(replaced, texts, kind):
    assert (kind, texts[kind], 1, [kind]) in replaced
    assert PII_SAMPLES[kind] not in texts[kind] and to_format_mask(
        texts[kind]
    ) == to_format_mask(TEXTS[kind])
    assert re.fullmatch("see .*, then", texts[kind])


def test_check_digits_are_valid(texts):
    digits = [int(digit) for digit in re.findall(r"\d", texts["card"])]
    assert digits[0] == 4
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    ) % 10 == 0
    iban = texts["iban"][4:-6].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_entity_format_variants_get_same_surrogate(texts):
    email, phone, card = texts["respelt"].split("|")
    assert email.lower() in texts["email"].lower()
    assert "1" + re.sub(r"\D", "", phone) == re.sub(r"\D", "", texts["phone"])
    assert card == re.sub(r"\D", "", texts["card"])


def test_names_preserve_gender_script_and_shared_surname(texts):
    latin_pattern = (
        r"Mrs\. (\w+) ([A-Z][a-z]+) met (\w+) \2\. \1 left, said Dr\. ([A-Z][a-z]+)\."
    )
    female_name, surname, male_name, other_surname = re.fullmatch(
        latin_pattern, texts["latin"]
    ).groups()
    assert female_name in GIVEN_NAMES["Latin", "female"].split()
    assert male_name in GIVEN_NAMES["Latin", "male"].split()
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                other_surname,
                "Anna",
                "Quillfeather",
                "Peter",
                "Ostrander",
            }
        )
        == 8
    )

    female_name, stem, male_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+)ова и (\w+) \2ов", texts["cyrillic"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert not {female_name, stem, male_name} & {"Ольга", "Выдум", "Иван"}


def test_replaces_every_word_of_long_names(spark):
    # These names are fictional.
    originals = [
        "Dr. Juan Carlos Quillfeather Ostrander came. Then Ostrander left.",
        "Anna Maria Elena Thistlewood Mrs. Pemberwick",
        "Dr. " + "Quillfeather " * 5000 + "Ostrander",
    ]
    replaced_df = replace_personal_data(
        make_documents_df(spark, enumerate(originals)), "secret"
    )
    four_part_name, adjacent_names, long_name = (
        text for _, text in rows(replaced_df, "doc_id", "text")
    )
    assert re.fullmatch(r"Dr\. \w+ \w+ \w+ (\w+) came\. Then \1 left\.", four_part_name)
    assert re.fullmatch(r"(\w+ ){4}Mrs\. \w+", adjacent_names)
    assert not re.search(
        "Quillfeather|Ostrander|Thistlewood|Pemberwick",
        four_part_name + adjacent_names + long_name,
    )


def test_handles_edge_case_rows(replaced, texts):
    assert all(
        (name, TEXTS[name], 0, []) in replaced for name in ("clean", "empty", "null")
    )
    assert texts["long"] == f"{PII_FREE_TEXT} {texts['email'][4:-6]}"
    null_id_texts = [text for doc_id, text, *_ in replaced if doc_id is None]
    assert null_id_texts == sorted([texts["card"], texts["card"], texts["phone"]])


def test_plan_has_no_python_udfs(result, capsys):
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_surrogates_in_small_value_space_are_unique_and_depend_on_secret(spark):
    values = [f"{n:02}" for n in range(40)]
    entities_df = make_df(
        spark, [("phone", value) for value in values * 2], "kind string, value string"
    )
    baseline, repartitioned, rekeyed = (
        dict(rows(assign_surrogates(df, secret), "value", "surrogate"))
        for df, secret in (
            (entities_df, "a"),
            (entities_df.repartition(3), "a"),
            (entities_df, "b"),
        )
    )
    assert (
        sorted(baseline) == values and len(set(baseline.values()) - set(values)) == 40
    )
    assert baseline == repartitioned != rekeyed
    with pytest.raises(ValueError, match="secret"):
        assign_surrogates(entities_df, "")
