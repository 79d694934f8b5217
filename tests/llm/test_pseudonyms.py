from datetime import date

import pytest

from tidemark.llm import pseudonyms

KEY = b"a key for tests"


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 1 << 12])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(v, size, KEY, b"t") for v in range(size)) == list(range(size))


@pytest.mark.parametrize("kind, text", [
    ("card", "4111 1111 1111 1111"), ("card", "4111111111111111"), ("ip", "97.51.17.173"), ("phone", "+1 (017) 555-7713"),
    ("ssn", "123-45-6789"), ("date", "2024-02-29"), ("date", "29.02.2024"), ("email", "jo.doe"), ("email", "x" * 64)])
def test_replacements_keep_the_format(kind, text):
    new = pseudonyms.pseudonym(kind, text, KEY)
    assert new != text and new == pseudonyms.pseudonym(kind, text, KEY)
    if kind == "ip":
        assert all(0 <= int(part) <= 255 for part in new.split("."))
        return
    assert [c.isdigit() for c in new] == [c.isdigit() for c in text]
    assert [c for c in new if not c.isalnum()] == [c for c in text if not c.isalnum()]
    if kind == "card":
        digits = new.replace(" ", "")
        assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    if text == "2024-02-29":
        date.fromisoformat(new)


def test_equal_values_stay_linked_and_invalid_ones_stay(spark):
    # Made-up people and numbers; 4111111111111112 has a wrong check digit, 999.1.1.1 and 2023-02-30 don't exist.
    rows = [(1, "Card 4111111111111111, mail jo.doe@example.com."), (2, "4111-1111-1111-1111 or jo.doe@example.com"),
            (3, "4111111111111112 999.1.1.1 2023-02-30 version 1.2.3"), (4, None), (5, "")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()}
    assert [s.kind for s in found[1].private] == ["card", "email"] and "4111111111111111" not in found[1].text
    assert found[1].text.split()[1].strip(",") == found[2].text.split()[0].replace("-", "")
    assert found[1].text.split()[3].rstrip(".") == found[2].text.split()[2]
    assert (found[3].text, found[3].private) == (rows[2][1], []) and found[4].text is None and found[5].text == ""


@pytest.mark.parametrize("text, value, kind", [
    # Made-up numbers: a card with its security code or expiry date, a card after other digits, a phone with an extension.
    ("4111 1111 1111 1111 123", "4111 1111 1111 1111", "card"), ("4111 1111 1111 1111 12/27", "4111 1111 1111 1111", "card"),
    ("no. 124 4111 1111 1111 1111", "4111 1111 1111 1111", "card"), ("555-123-4567 100", "555-123-4567", "phone")])
def test_numbers_beside_other_digits_are_replaced(text, value, kind):
    start = text.index(value)
    new, spans = pseudonyms.replace_private(text, KEY)
    assert spans == [(start, start + len(value), kind)]
    assert new == text.replace(value, pseudonyms.pseudonym(kind, value, KEY))


def test_lists_of_small_numbers_stay():
    text = "12 15 18 22 31 44 50 61 73 80 94"
    assert pseudonyms.replace_private(text, KEY) == (text, [])


def test_odd_rows_and_empty_table(spark, odd_documents):
    rows = pseudonyms.pseudonymise(odd_documents, KEY).collect()
    assert len(rows) == odd_documents.count() and not any(r.private for r in rows)
    assert pseudonyms.pseudonymise(odd_documents.limit(0), KEY).count() == 0


def test_new_social_security_numbers_are_valid_and_differ():
    # Made-up numbers.
    numbers = [f"{area:03}-{group:02}-6789" for area in range(1, 900, 7) for group in range(1, 100, 9) if area != 666]
    new = {pseudonyms.pseudonym("ssn", number, b"key") for number in numbers}
    assert len(new) == len(numbers) and all(pseudonyms.valid_ssn(number) for number in new)
    assert pseudonyms.pseudonym("ssn", "666-12-3456", b"key") is None
