"""Registry linkage: agreement of fields, planted persons and groups against plain versions."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from beatline.operators import linkage
from beatline.plans import batch_jobs

from .conftest import data_dir

SCHEMA = ", ".join(f"{name} string" for name in linkage.DETAILS)


def invented_person(r: random.Random) -> dict:
    """A made-up registry entry."""
    name = lambda: "".join(r.choice(["KA", "LO", "MIR", "TEN", "BRU", "SOL", "VEX", "DIN"]) for _ in range(4))
    return {"last": name(), "first": name(), "block": f"{r.randrange(100):03}XX W {name()} ST", "gender": r.choice(["MALE", "FEMALE"]),
            "race": r.choice(["BLACK", "WHITE", "ASIAN"]), "birth_date": f"{r.randint(1, 12):02}/{r.randint(1, 28):02}/{r.randint(1950, 2000)}",
            "height": f"{r.choice([5, 6])}{r.randrange(12):02}", "weight": str(r.randint(120, 300)), "victim_minor": r.choice("YN")}


def misspelled(text: str, r: random.Random) -> str:
    at = r.randrange(2, len(text))
    return text[:at] + r.choice("AEIOU") + text[at + 1:]


def rewritten(person: dict, kind: int, r: random.Random) -> dict:
    """The person as another clerk might write them; the mistakes are made up."""
    month, day, year = person["birth_date"].split("/")
    return person | [
        {"last": misspelled(person["last"], r), "weight": str(int(person["weight"]) + 9)},
        {"last": person["first"], "first": person["last"]},
        {"last": "ZZYZX", "block": "001XX N ELSEWHERE AVE"},
        {"birth_date": f"{month}/{day}/{int(year) + 1}", "height": None},
        {"birth_date": None, "gender": None},
        {"birth_date": f"{month}/{int(day) % 28 + 1:02}/{year}", "block": None},
        {"last": f" {person['last'].lower()} ", "race": ""},
    ][kind]


def frame(spark, people: list[dict]):
    return spark.createDataFrame([tuple(p[c] for c in linkage.DETAILS) for p in people], SCHEMA)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_levels(a: dict, b: dict) -> list[int]:
    def value(p: dict, name: str):
        text = (p[name] or "").strip().upper()
        if not text:
            return None
        if name == "birth_date":
            return datetime.strptime(text, "%m/%d/%Y").date()
        return int(text) // 100 * 12 + int(text) % 100 if name == "height" else int(text) if name == "weight" else text

    def close(name: str, x, y) -> bool:
        if name in ("last", "first"):
            swapped = (value(a, "last"), value(a, "first")) == (value(b, "first"), value(b, "last"))
            return swapped or min(len(x), len(y)) > 3 and edits(x, y) <= 2
        if name == "birth_date":
            return (x.year == y.year) + (x.month == y.month) + (x.day == y.day) == 2 or (x.year, x.month, x.day) == (y.year, y.day, y.month)
        return {"block": lambda: edits(x, y) <= 2, "height": lambda: abs(x - y) <= 2, "weight": lambda: abs(x - y) <= 20}.get(name, lambda: False)()

    levels = []
    for name in linkage.FIELDS:
        x, y = value(a, name), value(b, name)
        levels.append(-1 if x is None or y is None else 2 if x == y else 1 if close(name, x, y) else 0)
    return levels


def test_agreement_of_all_pairs(spark):
    r = random.Random(5)
    people = [invented_person(r) for _ in range(12)]
    people += [rewritten(p, i % 7, r) for i, p in enumerate(people)]
    entries = linkage.described(frame(spark, people)).checkpoint()
    details = {e["entry_id"]: {c: e[c] for c in linkage.DETAILS} for e in entries.collect()}
    got = linkage.compared(entries, F.lit(1)).collect()
    assert len(got) == len(details) * (len(details) - 1) // 2
    for a, b, levels in got:
        assert levels == plain_levels(details[a], details[b])


def test_compared_entries_are_not_sent_whole_to_the_driver(spark):
    r = random.Random(8)
    people = [invented_person(r) for _ in range(5)]
    entries = linkage.described(frame(spark, people + [rewritten(p, 0, r) for p in people])).checkpoint()
    found = linkage.compared(entries, F.explode(linkage.search_keys(F.col("d"))))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    pairs = linkage.candidates(entries).select("a", "b").collect()
    assert found.count() > len(pairs) == len(set(pairs)) == 5      # they share several keys


def test_rewritten_entries_find_their_person(spark):
    r = random.Random(6)
    people = [invented_person(r) for _ in range(400)]
    rows = [(n, p) for n, p in enumerate(people)] + [(n, rewritten(people[n], n % 7, r)) for n in range(140)]
    rows += rows[:3] * 50  # repeated rows
    got = linkage.link_registry(frame(spark, [p for _, p in rows])).collect()
    owner = {tuple(p[c] for c in linkage.DETAILS): n for n, p in rows}
    assert len(got) == len(owner) and sum(e["copies"] for e in got) == len(rows)
    groups: dict[str, set[int]] = {}
    for e in got:
        groups.setdefault(e["person_id"], set()).add(owner[tuple(e[c] for c in linkage.DETAILS)])
        assert (e["links"] > 0) == (e["probability"] is not None)
    assert all(len(owners) == 1 for owners in groups.values())      # nobody is mixed up
    assert len(groups) == len(people)                               # and nobody is left apart


def test_persons_are_connected_entries(spark):
    r = random.Random(7)
    order = r.sample(range(100, 1000), 200)
    links = list(zip(order[:19], order[1:20])) + [tuple(r.sample(order[20:], 2)) for _ in range(80)]
    group = {x: {x} for pair in links for x in pair}
    for a, b in links:
        union = group[a] | group[b]
        for x in union:
            group[x] = union
    got = linkage.persons(spark.createDataFrame([(str(min(p)), str(max(p))) for p in links], "a string, b string")).collect()
    assert {int(e): int(p) for e, p in got} == {x: min(g) for x, g in group.items()} and len(got) == len(group)


def test_registry_tables(spark):
    for name in ("sf0.001", "odd"):
        got = batch_jobs.registry_linkage_job(spark, data_dir(name)).toPandas()
        rows = spark.read.parquet(f"{data_dir(name)}/offender_registry.parquet")
        assert got["copies"].sum() == rows.count() and len(got) == rows.distinct().count()
    assert linkage.link_registry(frame(spark, [])).count() == 0
    empty = frame(spark, [dict.fromkeys(linkage.DETAILS)] * 3).union(frame(spark, [dict.fromkeys(linkage.DETAILS, "?")]))
    assert sorted(e["copies"] for e in linkage.link_registry(empty).collect()) == [1, 3]
