"""Small document tables that the tests build; all texts are made up for them."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("node", T.StringType()), T.StructField("length", T.IntegerType()), T.StructField("n_chars", T.IntegerType()),
])


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty, blank, very short and long texts, exact and near copies, and shared passages."""
    long = words(1, 300)
    near = [*long[:150], "changed", *long[151:]]
    passage = words(2, 60)
    return [
        (1, " ".join(long)), (2, " ".join(long)), (3, " ".join(near)), (3, " ".join(near)), (None, "a text without an id"),
        (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "É ñ 日本 🙂 released under the MIT-License.\nX"),
        (9, " ".join([*words(3, 40), *passage, *words(4, 40)])), (10, " ".join([*words(5, 70), *passage])),
        (11, " ".join(words(6, 30_000))), (12, "same same same " * 40), (13, "tab\tand  double  spaces \x1c <|endoftext|> end "),
    ]


def table(spark, rows=None):
    """The rows with further columns whose names the operators use themselves."""
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "x", None, len(t or "")) for i, t in rows], SCHEMA)
