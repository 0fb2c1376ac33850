"""The merge of a large batch broadcasts marks of its keys, in few rows."""

from pyspark.sql import functions as F

from ledgerline.operators import merge


def test_marks_find_every_match_in_few_rows(spark, monkeypatch):
    sent, broadcast = [], F.broadcast
    monkeypatch.setattr(merge.F, "broadcast", lambda df: sent.append(df) or broadcast(df))
    target, batch = spark.range(0, 60_000, 3).toDF("member"), spark.range(20_000).toDF("_bk_0")
    joined = merge._outer_join_of_touched(target, ["member"], batch, F.col("member") == F.col("_bk_0"), 20_000)
    both = F.count_if(F.col("member") == F.col("_bk_0"))
    assert tuple(joined.agg(F.count(F.lit(1)), F.count("member"), F.count("_bk_0"), both).first()) == (33_333, 20_000, 20_000, 6_667)
    assert sum(df.count() for df in sent) <= 200
