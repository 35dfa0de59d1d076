from triplake.llm.source_mixing import mix_positions, mixed


def test_mixed_keeps_every_row_once(spark):
    # Repeated and null ids, and columns named like those of the positions.
    rows = [(1, "a", 5, "x"), (1, "a", 5, "x"), (1, "b", 6, "y"), (2, None, 7, None), (None, "b", 8, "z"), (3, "b", 9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, position int, id string")
    out = mixed(docs, mix_positions(docs.select("doc_id", "source")))
    got = [tuple(r) for r in out.collect()]
    assert out.columns == docs.columns
    assert sorted(got, key=str) == sorted(rows, key=str)
    assert got[-1][0] is None
