"""Headerless text of any width, named by a separate file."""

from __future__ import annotations

import pytest

from cellweights.plans.preparation import prepare_table
from cellweights.sources.landed import read_named_text

# Made-up lines: a number with a missing value and a NaN, a string, an id, the label.
LINES = "1.5,a b,007,negative\n,a b,008,positive\nNaN,c,009,\n3,,010,negative \n"
NAMES = ["size.mm", "kind.of", "row.id", "class"]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "part.csv").write_text(LINES)
    return str(tmp_path)


def test_types_and_values(spark, folder):
    table = read_named_text(spark, folder, NAMES, text_columns=["row.id", "class"])
    assert table.dtypes == [("size.mm", "double"), ("kind.of", "string"), ("row.id", "string"), ("class", "string")]
    assert {tuple(map(str, r)) for r in table.collect()} == {
        ("1.5", "a b", "007", "negative"), ("None", "a b", "008", "positive"), ("nan", "c", "009", "None"), ("3.0", "None", "010", "negative "),
    }


def test_names_with_dots_are_prepared(spark, folder):
    table = read_named_text(spark, folder, NAMES, text_columns=["row.id", "class"])
    prepared = {r[0]: tuple(r[1:]) for r in prepare_table(table, "class", ["row.id"]).collect()}
    assert prepared == {"007": (0.0, 0.0, 0), "008": (None, 0.0, 1), "009": (None, 1.0, 1), "010": (1.0, None, 1)}


@pytest.mark.parametrize("names", [NAMES[:3], [*NAMES, "more"], ["a", "a", "b", "c"]])
def test_names_must_fit(spark, folder, names):
    with pytest.raises(ValueError):
        read_named_text(spark, folder, names)
