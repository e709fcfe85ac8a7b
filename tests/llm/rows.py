"""Rows with the odd cases that every operator has to take."""

import random

WORDS = "the of and river stone about letter würde être café 漢字 12 7.5 don't I'll x-ray".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".", "!?"]) for _ in range(n))


def odd_documents(spark):
    """Made-up documents: null and empty texts, repeated rows, a null id, long texts, clashing column names."""
    rows = [
        (1, None, "a", "x"), (2, "", "a", "x"), (3, "  \n\t ", None, "x"), (4, prose(4, 30), "a", None), (4, prose(4, 30), "a", None),
        (None, prose(5, 40), "b", "x"), (6, prose(6, 6000), "b", "x"), (7, "a" * 30000, "b", "x"), (8, "word " * 3000, "b", "x"),
        (9, "x <|endoftext|> y\r\n  z", "b", "x"), (10, prose(10, 700) + "\n" + prose(11, 90), "c", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").selectExpr(
        "*", "id as row", "id as host", "id as n_words", "id as length", "id as block", "id as piece"
    )
