"""The stages in order, each on what the one before kept."""

from tests.conftest import data_dir


def test_stages_keep_columns_and_pack_the_rest(spark):
    import corpus_pipeline
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {
        r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_survive_odd_rows(spark):
    """Made-up rows: nulls everywhere, repeated rows, and columns named like the stages' own."""
    import corpus_pipeline
    folder = data_dir("sf0.001")
    extra = "1 AS keep, doc_id AS kept, 'x' AS _lines, 3 AS n_lines, 4 AS block, 5 AS fp, 6 AS `count`"
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", extra.split(", ")[0], *extra.split(", ")[1:])
    row = docs.where("n_chars > 500 and lang = 'en'").limit(1)
    nulls = docs.limit(1).selectExpr("doc_id + 1000000 AS doc_id", *[
        f"CAST(NULL AS {kind}) AS `{name}`" for name, kind in docs.dtypes[1:]])
    docs = docs.unionByName(row).unionByName(nulls)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
        assert docs.where("kept = doc_id and _lines = 'x' and n_lines = 3 and `count` = 6").count() == docs.count() > 0
        assert stage(spark, before.limit(0), folder).count() == 0
    assert docs.groupBy("doc_id").count().where("count > 1").count() == 0
    assert corpus_pipeline.packed(spark, docs, folder).count() > 0
