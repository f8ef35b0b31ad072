import random

import pytest

COLUMNS = "doc_id long, text string, source string, size int, key string, score double"


@pytest.fixture(scope="session")
def words():
    """Invented words."""
    rng = random.Random(7)
    return ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]


@pytest.fixture(scope="session")
def texts(words) -> list:
    """Texts made up for the tests: random ones, copies, near copies, a shared passage, odd
    white space, case and scripts, a very long text, blank ones and nulls."""
    rng = random.Random(8)
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=70))
    return [
        *plain,
        *plain[:5] * 3,
        *(t.upper() for t in plain[5:8]),
        *(t + " end" for t in plain[10:20]),
        *(f"{a} {shared} {b}" for a, b in zip(plain[20:26], plain[30:36])),
        " ".join(rng.choices(words, k=9000)),
        "two\x0bwords", " x 日本語 \U0001f642", "a", "Ab", "", "", " \n\t ", None, None,
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with repeated rows, a null doc_id and source, and columns whose
    names the operators use themselves."""
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, i, "k", 0.5) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id here", "s1", None, None, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)
