"""The chain from raw documents to token ids, stage by stage.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def prose(rng, n):
    return " ".join("".join(rng.choice("abdegiklmnoprstu") for _ in range(rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, empty, repeated and very long texts, and what the stages read beside them."""
    rng, out = random.Random(5), tmp_path_factory.mktemp("corpus")
    texts = {i: prose(rng, rng.randrange(60, 160)) for i in range(200)}
    junk = {300 + i: "$$ CLICK!! " * rng.randrange(20, 60) + str(i) for i in range(100)}
    item = prose(rng, 40)
    shared = prose(rng, 12)
    odd = {400: None, 401: "", 402: texts[7], 403: f"{prose(rng, 80)} {item} {prose(rng, 80)}", 404: prose(rng, 60_000)}
    odd |= {500 + i: f"{prose(rng, 90)}\n{shared}" for i in range(4)}
    rows = [(i, x, None, "web", len(x or ""), 0.5) for i, x in (texts | junk | odd).items()]
    rows += [rows[3], (None, prose(rng, 90), None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*texts, *junk]] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return str(out)


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_each_stage_drops_what_it_should_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    every = set(ids(docs))

    good = stages["quality classifier"](spark, docs, folder)
    assert good.columns == docs.columns
    assert not set(range(300, 400)) & set(ids(good)) and set(range(200)) <= set(ids(good))

    lines = stages["line dedup"](spark, docs, folder)
    assert lines.columns == docs.columns and ids(lines) == ids(docs)
    kept = {r.doc_id: (r.text.count("\n"), r.n_chars == len(r.text)) for r in lines.where("doc_id >= 500").collect()}
    assert kept == {500: (0, True), 501: (0, True), 502: (0, True), 503: (1, True)}

    single = stages["near dedup"](spark, docs, folder)
    assert single.columns == docs.columns
    assert ids(single).count(3) == 1 and 7 in ids(single) and 402 not in ids(single)

    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.columns == docs.columns and every - set(ids(clean)) == {403}

    encoded = stages["byte-level BPE"](spark, docs, folder)
    assert ids(encoded) == ids(docs) and encoded.where("NOT round_trip").count() == 0


def test_the_chain_applies_every_decision(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    found = set(ids(out))
    assert not found & {402, 403, *range(300, 400)} and set(range(200)) | {404, *range(500, 504)} <= found
    assert out.where("NOT round_trip").count() == 0


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
