"""Label splitting: the shop's fixed rules, quirks included."""

from __future__ import annotations

import itertools

import pytest

from dealerlake.functions.labels import parse_labels

CASES = [
    ("Tesla Model X, red", "Tesla", "Model X,", "red"),
    ("Kia Rio, dark blue", "Kia", "Rio, dark", "dark blue"),
    ("Kia Rio,black", "Kia", "", "black"),
    ("Kia Rio", "Kia", "", ""),
    ("Kia", "Kia", "", ""),
    ("Kia, red", "Kia,", "", "red"),
    ("Land Rover Sport, red", "Land", "Rover Sport,", "red"),
    ("Kia  Rio, red", "Kia", " Rio,", "red"),
    ("Kia Rio, red ", "Kia", "Rio, red", "red"),
    ("Kia\u00a0Rio, red", "Kia\u00a0Rio,", "", "red"),
    ("Kia\tRio, red", "Kia\tRio,", "", "red"),
    ("kia Rio, Red", "kia", "Rio,", "Red"),
    ("Kia Rio, red, spare", "Kia", "Rio, red,", "red"),
    ("", "", None, ""),
    (None, None, None, None),
]

CLEAN_CASES = [
    ("Ardan K4, dark blue", "K4"),
    ("Ardan K4 red", "K4 red"),
    ("Ardan K4,red", "K4"),
    ("Ardan  K4 , red", "K4"),
    ("Ardan", ""),
    ("Ardan ,red", ""),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, auto string")
    return {r["i"]: r for r in parse_labels(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_split(parsed, index):
    auto, brand, model, color = CASES[index]
    row = parsed[index]
    assert (row["brand"], row["model_name"], row["color"]) == (brand, model, color), auto


def test_clean_split(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEAN_CASES)], "i int, auto string")
    got = {r["i"]: r["model_name"] for r in parse_labels(df, clean_model=True).collect()}
    assert [got[i] for i in range(len(CLEAN_CASES))] == [c[1] for c in CLEAN_CASES]


def test_split_is_native(spark, capsys):
    df = spark.createDataFrame([("Kia Rio, red",)], "auto string")
    parse_labels(df).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_labels_are_split_at_every_single_space(spark):
    """All labels of up to six spaces, letters and commas, made up for the test."""
    labels = ["".join(t) for n in range(7) for t in itertools.product(" é,", repeat=n)]
    found = parse_labels(spark.createDataFrame([(a,) for a in labels], "auto string")).collect()
    assert {(r["auto"], r["brand"], r["model_name"]) for r in found} == {(a, a.split(" ")[0], " ".join(a.split(" ")[1:-1]) if a else None) for a in labels}
