"""Small document tables that the tests make up, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(rng, n, size=400):
    return " ".join(rng.choice(["ka", "lo", "mi", "Nu", "éra", "Sol"]) + str(rng.randrange(size)) for _ in range(n))


def documents(seed=1, n=120):
    """Made-up documents: plain ones, copies, near copies, repeated lines, nulls, spaces and one very long text."""
    rng = random.Random(seed)
    texts = [words(rng, rng.randrange(1, 200)) for _ in range(n)]
    texts += [texts[3]] * 5 + [texts[4] + " end"] * 3 + [texts[5].upper()]
    texts += [None, None, "", " \t\r\n\v\f ", "#*$%&|<> \n x", "one", "a b", "same line\nsame line\n\n \nsame line",
              "x y z " * 60, "a\x1cb c d \U0001F600 z", words(rng, 60_000)]
    rows = [(k, t, "en", rng.choice(["s1", "s2", "s2", "s2", "é", "", None]), len(t or "")) for k, t in enumerate(texts)]
    return rows


def frame(spark, rows, extra=False):
    """The rows as documents, with columns whose names clash with helpers' if ``extra``."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if extra:
        docs = docs.selectExpr("*", "1 AS row", "2 AS size", "3 AS copies", "4 AS m", "5 AS kept", "6 AS rank",
                               "7 AS hash", "8 AS quality", "9 AS component_id", "10 AS words", "11 AS `range`")
    return docs


def same_rows(got, want):
    """Equal rows, repeats counted, in any order."""
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, want), key=key)
