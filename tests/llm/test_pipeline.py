"""Every stage, and the whole pipeline, on documents whose other columns bear awkward names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.session import run_dir

CLASHING = ["quality", "chunks_removed", "_doc", "_row", "_hash", "epoch", "_lang", "others", "component_id", "kept", "tokens", "a b.c"]


@pytest.fixture(scope="module")
def folders(spark, data_dir):
    """The same documents twice: as they are, and with further columns."""
    read = lambda t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
    found = {}
    for kind, more in (("plain", []), ("clashing", CLASHING)):
        found[kind] = run_dir(spark, f"documents-{kind}")
        read("documents").select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in more]).write.parquet(f"{found[kind]}/documents.parquet")
        read("labels").write.parquet(f"{found[kind]}/labels.parquet")
    return found


def test_stages_keep_columns_and_decide_alike(spark, folders):
    docs = {kind: spark.read.parquet(f"{base}/documents.parquet") for kind, base in folders.items()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = {kind: stage(spark, docs[kind], folders[kind]).cache() for kind in docs}
        assert left["clashing"].columns == docs["clashing"].columns
        for row in left["clashing"].select("doc_id", *[f"`{c}`" for c in CLASHING]).collect():
            assert list(row)[1:] == [f"{c}{row.doc_id}" for c in CLASHING], name
        ids = {kind: sorted((r.doc_id, r.text) for r in rows.select("doc_id", "text").collect()) for kind, rows in left.items()}
        assert ids["plain"] == ids["clashing"] and 0 < len(ids["plain"]), name
        docs = left


def test_whole_run(spark, folders):
    plain, clashing = (corpus_pipeline.run(spark, folders[k]).toPandas() for k in ("plain", "clashing"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(map(tuple, plain[columns].values)) == sorted(map(tuple, clashing[columns].values)) and len(plain)
    assert plain.groupby("sequence_id").length.sum().max() <= 1024


def test_empty_documents(spark, folders):
    none = spark.read.parquet(f"{folders['plain']}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folders["plain"]).count() == 0, name
