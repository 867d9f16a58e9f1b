"""Planted typing errors are found, and different customers stay apart, whatever the size of blocks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from petmart.plans import persons

COLUMNS = "n int, fname string, lname string, age int, email string, country string, zip_code string, pet_type string, pet_name string, pet_breed string, pet_cat string"


def mistyped(text: str | None, chance: random.Random) -> str | None:
    if text is None or len(text) < 3:
        return text
    i = chance.randrange(len(text) - 1)
    one, two = text[i], text[i + 1]
    return text[:i] + chance.choice([two, one + one + two, "#" + two, two + one]) + text[i + 2:]


@pytest.mark.parametrize("large", [5, 1000])
def test_entries_of_one_person_are_found(spark, monkeypatch, large):
    # made-up customers; a third of them share a family name and a postal code
    chance = random.Random(4)

    def word(n):
        return "".join(chance.choice("abdegiklmnoprstuvz") for _ in range(n)).title()

    rows = []
    for i in range(250):
        last, code = ("Common", "12345") if i % 3 == 0 else (word(7), str(chance.randrange(10000, 99999)))
        first = word(6)
        rows.append((i, first, last, chance.randrange(20, 70), f"{first[0]}{last}{i}@mail.example".lower(), "Peru", None if i % 10 == 1 else code,
                     "cat", word(5), word(8), "Cats"))
    again = [(r[0], *(mistyped(v, chance) if isinstance(v, str) else v and v + 1 for v in r[1:])) for r in rows]
    monkeypatch.setattr(persons.blocks, "__defaults__", (large,))
    found = persons.match_persons(spark.createDataFrame(rows + again + rows[:5], COLUMNS)).collect()
    people, entries = defaultdict(set), defaultdict(set)
    for r in found:
        people[r.person_id].add(r.n)
        entries[r.n].add(r.person_id)
    assert len(found) == 505
    assert sum(len(ids) == 1 for ids in entries.values()) >= 0.95 * 250
    assert sum(len(own) > 1 for own in people.values()) <= 2
