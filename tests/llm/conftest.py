import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# names that operators use for their own columns
CLASHES = ["row", "key", "id", "words", "size", "root", "time", "times", "score", "cuts", "fingerprint", "removed_lines"]


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Invented documents with copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    shared = [sentence(rng, 60) for _ in range(3)]
    found = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        lines = [sentence(rng, rng.randint(3, 50), ("abcdefgh", "mnopqrst")[i % 2]) for _ in range(rng.randint(1, 6))]
        if i % 7 == 0:
            lines.insert(len(lines) // 2, shared[i % 3])
        found.append((i, "\n".join(lines), lang, f"s{i % 4}"))
    found += [(60 + i, found[5][1], "en", "s0") for i in range(9)]  # copies
    found += [(70 + i, found[2][1] + f" extra{i}", "en", "s1") for i in range(4)]  # near copies
    found += [(80, None, "en", "s1"), (81, "", "de", None), (82, " \n\t ", None, "s2"), (83, "12 345 !?", "en", "s2"),
              (84, "ÀÉ ñandú 漢字 🙂 x", None, None), (None, "a lonely text here", "en", "s1"),
              (85, sentence(rng, 30_000), "en", "s3"), (4, found[4][1], "en", "s0"), (4, "another text with that id", "en", "s0")]
    return [(*row, None if row[1] is None else len(row[1])) for row in found]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def clashing(docs):
    from pyspark.sql import functions as F
    return docs.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHES])
