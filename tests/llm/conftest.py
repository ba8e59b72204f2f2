"""Small made-up corpora for the corpus operators; no text here is real."""

from __future__ import annotations

import random

import pytest

#: Rows that every operator has to stand: nulls, blanks, repeats, one long word, clashing ids.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "é" * 5000), (904, "a b"), (904, "a b"), (904, "c d"), (None, "no id"), (None, None)]


@pytest.fixture(scope="session")
def vocabulary():
    dice = random.Random(5)
    return ["".join(dice.choice("abdeiklmnorstuüé") for _ in range(dice.randint(2, 9))) for _ in range(400)]


@pytest.fixture(scope="session")
def texts(vocabulary):
    """Documents of several lines, some copied, some sharing passages, some repeating themselves."""
    dice = random.Random(6)

    def line(n):
        return " ".join(dice.choice(vocabulary) for _ in range(n))

    shared = line(45)
    rows = [(i, "\n".join(line(dice.randint(5, 40)) for _ in range(dice.randint(1, 6)))) for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    rows += [(200 + i, f"{line(9)} {shared} {line(7)}") for i in range(8)]
    rows += [(300, " ".join([line(30)] * 4)), (301, "word " * 300)]
    return rows + ODD


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
