"""The keys, numbers and addresses in these tests are synthetic or come from published examples."""

import datetime
import hashlib
import ipaddress
import itertools
import random
import re
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from rosterspark.llm.feistel import permute
from rosterspark.llm.pii_formats import FORMATS
from rosterspark.llm.pseudonyms import (
    SECRET_CONFIG_KEY,
    build_pseudonym_report,
    pseudonymize,
    depseudonymize,
    session_key,
)
from tests.llm.corpus import assert_no_python, documents, edge_case_documents
from tests.support import assert_same_rows, make_df, rows, settings

KEY = "a made-up key"
VALID_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5555-5555-5555-4444",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+12025550143",
        "1-202-555-0143",
        "+44 20 7946 0958",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ip_address": ["192.0.2.17", "255.255.255.0"],
    "email": ["jo.abel+7@example.org", "J@mail.example.com"],
    "date": [
        "2024-02-29",
        "02/29/2024",
        "29.02.2024",
        "29-Feb-2024",
        "1900-01-01",
        "2099-12-31",
    ],
}
INVALID_VALUES = [
    *(
        "4111111111111112",
        "9111111111111110",
        "x4111111111111111",
        "41111111111111111111",
        "0.4111111111111111",
    ),
    *(
        "DE88370400440532013000",
        "666-05-1120",
        "078-00-1120",
        "192.0.2.256",
        "192.0.02.1",
        "1.2.3.4.5",
        "+1 2 34",
    ),
    *(
        "2023-02-29",
        "13/13/2024",
        "1899-12-31",
        "29-Foo-2024",
        "version 2.0",
        "in 1999, 12 of 345",
        "a@b",
        "٤١١١",
    ),
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(text):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def reference_feistel(digits, radices, tweak):
    secret = hashlib.sha256(f"feistel:{KEY}".encode()).hexdigest()
    digits = list(digits)
    for round_index in range(10):
        message = f"{secret}|{round_index}|{radices}|{digits[1 - round_index % 2 :: 2]}|{tweak}"
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for position in range(round_index % 2, len(digits), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(struct.pack("<i", position), seed), signed=True
            )
            digits[position] = (digits[position] + shift) % radices[position]
    return tuple(digits)


def with_cards_replaced_by_trying_every_substring(text):
    pattern = next(
        pii_format.pattern for pii_format in FORMATS if pii_format.kind == "card"
    )
    start = 0
    while start < len(text):
        for end in range(len(text), start, -1):
            card = text[start:end]
            is_delimited = not (
                text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            )
            if (
                is_delimited
                and re.fullmatch(pattern, card)
                and re.match("2[2-7]|[3-6]", card)
                and passes_luhn(card)
            ):
                body = list(map(int, extract_digits(card)[2:-1]))
                body = card[:2] + "".join(
                    map(
                        str,
                        reference_feistel(body, [10] * len(body), f"card|{card[:2]}"),
                    )
                )
                pseudonym = next(
                    f"{body}{check_digit}"
                    for check_digit in range(10)
                    if passes_luhn(f"{body}{check_digit}")
                )
                text = (
                    text[:start]
                    + re.sub("[0-9]", "{}", card).format(*pseudonym)
                    + text[end:]
                )
                start = end
                break
        start += 1
    return text


def pseudonymize_texts(spark, texts, key=KEY):
    df = make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    return {texts[row.doc_id]: row for row in build_pseudonym_report(df, key).collect()}


@pytest.fixture(scope="module")
def pseudonyms(spark):
    results = pseudonymize_texts(spark, list(itertools.chain(*VALID_VALUES.values())))
    for kind, values in VALID_VALUES.items():
        assert all(
            results[value].pseudonyms == [(kind, results[value].text)]
            for value in values
        )
    return {
        kind: [results[value].text for value in values]
        for kind, values in VALID_VALUES.items()
    }


@pytest.mark.parametrize("radices", [[7], [2, 3], [10, 10, 10], [17, 97]])
def test_feistel_network_permutes_entire_domain(spark, radices):
    domain = list(itertools.product(*map(range, radices)))
    args = (lit(radices), lit("tweak"), KEY)
    df = make_df(spark, "digits array<int>", [(list(digits),) for digits in domain])
    df = df.withColumn("image", permute(col("digits"), *args))
    originals, permuted, restored = zip(
        *rows(df.select("*", permute(col("image"), *args, True))), strict=True
    )
    assert sorted(permuted) == domain and restored == originals
    assert list(permuted) == [
        reference_feistel(digits, radices, "tweak") for digits in originals
    ]
    assert (
        len(domain) < 10
        or sum(a == b for a, b in zip(originals, permuted, strict=True)) < 10
    )


def test_pseudonyms_are_valid_format_preserving_and_differ_from_originals(pseudonyms):
    for kind, values in VALID_VALUES.items():
        assert all(
            old != new and shape(old) == shape(new)
            for old, new in zip(values, pseudonyms[kind], strict=True)
        )
    assert all(map(passes_luhn, pseudonyms["card"]))
    for iban in (iban.replace(" ", "") for iban in pseudonyms["iban"]):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert all(map(ipaddress.ip_address, pseudonyms["ip_address"]))


def test_pseudonyms_are_consistent_across_formats_and_contexts(spark, pseudonyms):
    for kind, num_equivalent in (("card", 2), ("iban", 2), ("phone", 4)):
        assert (
            len(
                {
                    extract_digits(value)[-10:]
                    for value in pseudonyms[kind][:num_equivalent]
                }
            )
            == 1
        )
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d-%b-%Y")
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )

    template = "Zoë 👩 paid ({0}), {0}!! from {1}. At {2}T10:15\n{3}###"
    old, new = (
        [values[kind][0] for kind in ("card", "ip_address", "date", "email")]
        for values in (VALID_VALUES, pseudonyms)
    )
    text = template.format(*old)
    assert (
        pseudonymize_texts(spark, [text])[text].text
        == template.format(*new)
        != pseudonymize_texts(spark, [text], "other")[text].text
    )


def test_detects_valid_value_overlapping_invalid_span(spark):
    templates = {
        "ES91 2100 0418 4502 0005 1332": "{} EUR",
        "BE68 5390 0754 7034": "{} BIC",
        "4111 1111 1111 1111": "in 2024 {} 0927",
        "+44 20 7946 0958": "{} 1234",
    }
    texts = [
        *templates,
        *(template.format(value) for value, template in templates.items()),
    ]
    results = pseudonymize_texts(spark, texts)
    for value, template in templates.items():
        assert (
            results[template.format(value)].text
            == template.format(results[value].text)
            != template.format(value)
        )
    df = documents(spark, list(enumerate(texts)))
    assert_same_rows(depseudonymize(pseudonymize(df, KEY), KEY), df)


def test_number_sequences_match_brute_force_and_are_restorable_from_report(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"{rng.randrange(2000, 7000)}" for _ in range(rng.randint(4, 14)))
        for _ in range(300)
    ]
    df = documents(spark, list(enumerate(texts)))
    report_df = build_pseudonym_report(df, KEY)
    expected = list(
        enumerate(map(with_cards_replaced_by_trying_every_substring, texts))
    )
    assert_same_rows(report_df.select("doc_id", "text"), expected)
    assert sum(new != texts[i] for i, new in expected) > 100
    restored_df = depseudonymize(report_df, KEY, among=col("pseudonyms.value"))
    assert_same_rows(restored_df.select("doc_id", "text"), list(enumerate(texts)))


def test_handles_non_ascii_emails_spaced_phones_and_multiple_date_formats(spark):
    emails = [
        "josé.garcía@example.org",
        "zoë@example.org",
        "ZOË@example.org",
        "Иван.Łukasz@example.org",
    ]
    phones = ["(202) 555 0143", "202 555 0143", "202-555-0143"]
    date_formats = [
        "%Y-%m-%d",
        "%Y/%-m/%-d",
        "%-m/%-d/%Y",
        "%-d.%-m.%Y",
        "%-d %B %Y",
        "%d %b %Y",
        "%B %-d, %Y",
    ]
    days = [
        datetime.date(1992, 1, 1) + datetime.timedelta(offset) for offset in range(366)
    ]
    dates = {
        day.strftime(fmt): (day, fmt)
        for day in days
        for fmt in date_formats + ["%d/%m/%Y"] * (day.day > 12)
    }
    texts = [*emails, *phones, *dates]
    results = {text: row.text for text, row in pseudonymize_texts(spark, texts).items()}

    assert all(
        email[:3] != results[email][:3] and len(email) == len(results[email])
        for email in emails
    )
    assert results[emails[1]] == results[emails[2]].lower()
    assert (
        len(
            {extract_digits(results[phone]) for phone in phones}
            | {extract_digits(phones[0])}
        )
        == 2
    )
    date_pairs = {
        (day, datetime.datetime.strptime(results[text], fmt.replace("%-", "%")))
        for text, (day, fmt) in dates.items()
    }
    assert (
        len(date_pairs) == len({new for _, new in date_pairs}) == len(days)
        and sum(day == new.date() for day, new in date_pairs) < 3
    )
    df = documents(spark, list(enumerate(texts)))
    assert_same_rows(depseudonymize(pseudonymize(df, KEY), KEY), df)


def test_invalid_values_are_unchanged(spark):
    assert all(
        (row.text, row.n_replaced) == (text, 0)
        for text, row in pseudonymize_texts(spark, INVALID_VALUES).items()
    )


def test_edge_case_documents_round_trip(spark):
    rng = random.Random(1)
    fragments = [*itertools.chain(*VALID_VALUES.values()), *INVALID_VALUES, "and", "\n"]
    mixed_texts = [
        rng.choice([" ", "-", ".", ", "]).join(rng.choices(fragments, k=size))
        for size in [6] * 150 + [3000]
    ]
    df = documents(spark, [*edge_case_documents(), *enumerate(mixed_texts, start=1000)])
    pseudonymized_df = pseudonymize(df, KEY)
    assert_no_python(pseudonymized_df)
    assert_same_rows(depseudonymize(pseudonymized_df, KEY), df)
    assert_same_rows(
        pseudonymized_df.filter("doc_id < 1000"), df.filter("doc_id < 1000")
    )
    assert build_pseudonym_report(documents(spark, []), KEY).collect() == []
    assert rows(build_pseudonym_report(documents(spark, [(None, None)]), KEY)) == [
        (None, None, (), 0)
    ]


def test_reads_key_from_session_config_and_reports_missing_key(spark, caplog):
    with settings(spark, {SECRET_CONFIG_KEY: KEY}):
        assert session_key(spark) == KEY and not caplog.text
    assert session_key(spark) != KEY and SECRET_CONFIG_KEY in caplog.text
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")
