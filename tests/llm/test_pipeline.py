"""The corpus pipeline on small made-up documents, stage by stage."""

import random

import corpus_pipeline

EN = "stock order shelf parcel lorry crate dock label scale rack pallet depot route driver invoice".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id int"


def test_stages_drop_mask_and_pack(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(EN, k=80)), "en", "s", 0, 1) for i in range(1, 60)]
    copy, secret = rows[4][1], "password=abcdefgh12345678"  # made up
    rows += [(70, copy, "en", "s", 0, 1), (71, None, None, None, None, None), (72, "123 456", "en", None, 0, 1)]
    rows += [(73, " ".join(rng.choices(EN, k=50)) + " " + secret, None, "s", 0, 1)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "component_id"]
        kept.append({r["doc_id"]: r for r in docs.collect()})
    assert set(kept[0]) == {*range(1, 60), 70, 73}
    assert set(kept[1]) == set(kept[2]) == {*range(1, 60), 73}
    assert secret not in kept[2][73]["text"] and kept[2][73]["n_chars"] == len(kept[2][73]["text"])
    assert all(kept[2][i]["text"] == kept[0][i]["text"] for i in range(1, 60))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept[2])


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join(rng.choices(EN, k=80)) for _ in range(4))
    # Repeated rows, copies without an id, and an id shared by a copy and a text of its own.
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (3, d), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, 1) for i, t in rows], COLUMNS).repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (3, d), (None, None)], key=str)
