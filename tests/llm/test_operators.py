"""Text preparation operators against brute force, exact round trips and odd rows.

All texts, ids and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm import language, licences, packing, pieces, secrets, simhash, token_store, vector_search, warc, winnowing
from stockflow.llm.components import connected_components
from stockflow.llm.tokens import END_ID, TextEncoder, tokenizer_json
from stockflow.session import new_work_dir, ship_package

WORDS = "stock order shelf parcel lorry crate dock label scale rack pallet depot route driver invoice".split()
# Columns whose names the operators use themselves must not disturb them.
SCHEMA = "doc_id long, text string, lang string, fingerprint string, row int, `secrets` string, start long, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", ",", ".\n"]) for _ in range(words))


TEXTS = {
    1: prose(1, 80),
    2: prose(1, 80),
    3: prose(1, 80)[:300] + prose(99, 40),
    4: prose(4, 60),
    5: "",
    6: None,
    7: " \n\t ",
    8: prose(8, 9000),
    9: "It's ÉTÉ — 12½ <|endoftext|> 日本 don't\x0b\x1cx",
    10: "a",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x", 1, "y", 7, None) for i, t in TEXTS.items()]
    rows += [rows[0], (None, TEXTS[1], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows, key="doc_id"):
    found = {}
    for row in rows:
        found.setdefault(row[key], []).append(row)
    return found


def reference_ids(text):
    whole = Tokenizer.from_str(tokenizer_json()).encode(text or "", add_special_tokens=False).ids
    return np.array([*whole, END_ID], "<u4")


def test_encoding_by_word_equals_encoding_whole_texts():
    import pyarrow as pa

    encoder, rng = TextEncoder(tokenizer_json()), random.Random(3)
    assert encoder.by_word
    signs = [*"abcEÉéßİΣσςsS '’-_.,!#<|>\t\n\x0b\x1c\x85\xa0 ̧́日本12½µº", "'s", "'re", "<|endoftext|>", "it's"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)] + [None, ""]
    expected = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    found = list(encoder.documents(pa.array(texts)))
    assert [f.tolist() for f in found] == [[*e.ids, END_ID] for e in expected]


def test_packing_keeps_every_id_and_fills_sequences(docs, empty):
    rows = packing.pack_documents(docs, capacity=64, group_sequences=4).collect()
    for doc, text in TEXTS.items():
        pieces_of = sorted((r for r in by_id(rows)[doc]), key=lambda r: r["start"])
        copies = 2 if doc == 1 else 1
        ids = reference_ids(text)
        assert sum(r["length"] for r in pieces_of) == copies * len(ids)
        for r in pieces_of:
            assert r["token_ids"] == ids[r["start"] : r["start"] + r["length"]].tobytes() and r["doc_tokens"] == len(ids)
    for _, parts in by_id(rows, "sequence_id").items():
        parts.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in parts])
        assert [r["offset"] for r in parts] == [0, *ends[:-1]]
        assert ends[-1] == 64 or ends[-1].bit_count() == 1 and ends[-1] < 64
    assert packing.pack_documents(empty).count() == 0


def test_packing_evens_out_cost():
    rng = random.Random(5)
    lengths = [rng.randint(20, 1500) for _ in range(400)]
    placed = packing.balance(lengths, 2048, 256)
    cost = {}
    for _, _, n, sequence, _ in placed:
        cost[sequence] = cost.get(sequence, 0) + n * (1 + n / (6 * 256))
    full = [c for s, c in cost.items() if s < sum(lengths) // 2048]
    assert max(full) < 1.25 * np.mean(full)


def test_token_store_round_trip(spark, docs, empty):
    path = new_work_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, 1, *sorted(TEXTS)]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    for r in rows[2:]:
        assert r["token_ids"] == reference_ids(TEXTS[r["doc_id"]]).tobytes()
    some = token_store.read_tokens(spark, path, only=[8, 4]).collect()
    assert {(r["doc_id"], r["start"]) for r in some} == {(r["doc_id"], r["start"]) for r in rows if r["doc_id"] in (4, 8)}
    path = new_work_dir(spark, "test-tokens")
    token_store.write_tokens(empty, path)
    assert token_store.read_tokens(spark, path).count() == 0


def brute_simhash(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def test_near_duplicates_of_odd_rows(docs, empty):
    found = by_id(simhash.near_duplicates(docs).collect())
    assert {i: r[0]["fingerprint"] for i, r in found.items() if i} == {i: brute_simhash(t) for i, t in TEXTS.items()}
    groups = {i: r[0]["component_id"] for i, r in found.items()}
    assert groups[2] == 1 and groups[6] == groups[7] == 5 and groups[4] == 4 and len(found[1]) == 2
    assert {r["component_id"] for r in found[None]} == {1, 5}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_near_links_connect_what_brute_force_connects(spark, fan_out):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(150)]
    points = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    points = np.array(sorted(points), np.uint64)
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 3)
    expected = simhash.merge_labels(len(points), a, b)
    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = simhash.near_links(frame, bits=3, shard_rows=100, sample_per_shard=20, fan_out=fan_out)
    rows = connected_components(links).collect()
    group = {r["node"]: r["component"] for r in rows}
    found = [group.get(int(p), int(p)) for p in points.view(np.int64)]
    assert len(set(found)) == len(set(expected)) == len(set(zip(found, expected)))
    assert links.count() < len(a)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 60)]
    links = spark.createDataFrame([*path, *star, (5, 5), (None, 3), *star[:3]], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 60)}}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (400, 6)).round(1)  # coarse, so many scores tie
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0, 0), (901, [None] * 6, 0, 0), (902, [float("nan")] * 6, 0, 0), (None, [1.0] * 6, 0, 0)]
    frame = spark.createDataFrame([*rows, *odd, (903, [0.5, 0.5], 0, 0), rows[3]], "vec_id long, embedding array<double>, rank int, score int")
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    found = vector_search.top_scores(frame, frame.where("vec_id % 20 = 0 or vec_id > 900"), shard_rows=60)
    rows = [tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert vector_search.top_scores(frame.limit(0), frame.limit(0)).count() == 0


def test_pieces_equal_exhaustive_search_and_round_trip(spark, docs):
    codec = pieces.PieceCodec(pieces.piece_model())

    def best(word):
        top = [(0.0, ())]
        for end in range(1, len(word) + 1):
            ways = [(top[s][0] + codec.scores[word[s:end]][0], (*top[s][1], codec.scores[word[s:end]][1])) for s in range(end) if word[s:end] in codec.scores]
            top.append(max(ways, key=lambda w: w[0]))
        return list(top[-1][1])

    words = ["▁the", "▁there", "▁therefore", "▁thermal", "▁▁x", "▁stocks", "▁stockings", "▁été"]
    assert dict(codec.segment(words)) == {w: best(w) for w in words}
    ship_package(spark)
    model = pieces.piece_model()
    coded = docs.withColumn("ids", pieces.encode_pieces("text", model))
    back = coded.select(F.coalesce("text", F.lit("")).alias("text"), pieces.decode_pieces("ids", model).alias("back")).collect()
    assert len(back) == 13 and all(r["text"] == r["back"] for r in back)


def test_pieces_of_long_and_missing_texts(spark, empty):
    ship_package(spark)
    model = pieces.piece_model()
    texts = ["日本語" * 60_000, "stock" * 30_000, None, "", "a.b,c▁d"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    coded = frame.withColumn("ids", pieces.encode_pieces("text", model)).withColumn("back", pieces.decode_pieces("ids", model))
    found = {r["doc_id"]: r["back"] for r in coded.collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "", 3: "", 4: "a.b,c d"}
    assert empty.select(pieces.encode_pieces("text", model)).count() == 0
    codec = pieces.PieceCodec(model)
    codec.encode([f"w{i}" for i in range(1000)] + ["x" * 500])
    assert codec.held > 0 and all(len(w) <= 40 for w in codec.known)


def test_languages_are_told_apart_and_strangers_rejected(spark):
    ship_package(spark)
    other = "lager regal kiste waage palette spur fahrer rechnung schiff hafen brücke straße".split()
    rng = random.Random(2)
    text = lambda words: " ".join(rng.choices(words, k=rng.randint(5, 60)))
    rows = [(i, text(WORDS if i % 2 else other), "en" if i % 2 else "de") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(frame.where("doc_id < 120"), rows_per_language=40)
    found = frame.where("doc_id >= 120").select("lang", language.detect_language("text", model).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and r["f"]["accepted"] for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",), ("жщю ыэя " * 300,)], "text string")
    found = [r[0] for r in odd.select(language.detect_language("text", model)).collect()]
    assert [f["lang"] for f in found[:3]] == ["und"] * 3 and not any(f["accepted"] for f in found)
    assert language.fit_languages(frame.limit(0)).predict("stock")[0] == "und"


def test_samples_count_copies_once(spark):
    rows = [(prose(i, 30), "en") for i in range(60)] + [(f"lager kiste waage {i}", "de") for i in "abcdefghij"]
    copies = spark.createDataFrame(rows, "text string, lang string").crossJoin(spark.range(2000).select())
    model = language.fit_languages(copies, rows_per_language=20)
    assert {*model.languages} == {"de", "en"} and model.predict("kiste lager")[0] == "de"
    dictionary = token_store.train_dictionary(copies, tokenizer_json(), "text", 20, 4000)
    assert len(dictionary) > 1000


def test_licence_notices(docs, empty, spark):
    text = "Some words.\nreleased under the  MIT license\nLicensed under CC BY-NC 4.0.\nAll of it."
    frame = docs.union(spark.createDataFrame([(77, text, *[None] * 6)], SCHEMA))
    found = licences.find_licences(frame).collect()
    assert [(r["doc_id"], r["line"], r["licence"]) for r in sorted(found, key=lambda r: r["line"])] == [(77, 2, "MIT"), (77, 3, "CC-BY-NC-4.0")]
    assert licences.find_licences(empty).count() == 0


def test_licence_texts_and_notices_across_lines():
    matcher = licences.LicenceMatcher(licences.licence_templates(), 0.8)
    found = lambda text: [(line, name) for line, name, _ in matcher.notices(text)]
    texts = {path.stem: path.read_text("utf-8") for path in (Path(licences.__file__).parent / "licence_texts").glob("*.txt")}
    assert {"MIT", "Apache-2.0", "BSD-3-Clause", "GPL-3.0"} <= texts.keys()
    for name, text in texts.items():
        assert found(f"{prose(1, 30)}.\n{text}\n{prose(2, 30)}")[0][1] == name
    wrapped = "Crates and labels.\nOur work is licensed under the GNU General\nPublic License, version 2. Pallets follow."
    assert found(wrapped) == [(2, "GPL-2.0")]
    assert found("Stock lists come first. Released under the MIT License. Copyright 2020 Foo") == [(1, "MIT")]
    assert found("Licensed under the MIT Licence") == [(1, "MIT")]
    assert found("Copyright (c) 2020 Foo. All rights reserved.") == [(1, "all-rights-reserved")]
    assert found("It is under the GNU General Public License.") == [(1, "GPL")]
    assert found("All rights reserved. " * 3) == [(1, "all-rights-reserved")] * 3
    assert found("The terms of the order are under the label.") == []


def test_winnowing_keeps_the_smallest_of_each_window(docs, spark):
    text = prose(3, 400) + "a" * 200
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = winnowing.gram_hashes(codes, 10).tolist()
    expected = set()
    for i in range(len(hashes) - 19):
        window = hashes[i : i + 20]
        expected.add(i + max(j for j, h in enumerate(window) if h == min(window)))
    assert winnowing.winnow(text, 10, 20)[1].tolist() == sorted(expected)
    prints = winnowing.add_prints(docs, {"start": "text"}).where("doc_id = 4").first()["start"]
    assert prints["hashes"] == winnowing.prints_of(TEXTS[4], 30, 71)[0].tolist() and len(prints["positions"]) == len(prints["hashes"])
    found = winnowing.compare_texts(docs.withColumn("other", F.lit(TEXTS[1])), "start", "text", ["other"])
    rows = by_id(found.select("doc_id", F.col("start.others")[0]["likeness"].alias("near"), F.col("start.fingerprint").alias("f")).collect())
    assert rows[1][0]["near"] == rows[2][0]["near"] == 1.0 and rows[4][0]["near"] == 0.0 and 0.2 < rows[3][0]["near"] < 0.9
    assert rows[1][0]["f"] == rows[2][0]["f"] != rows[3][0]["f"] and rows[5][0]["f"] == rows[6][0]["f"]
    shared = prose(9, 40)[:100]
    a, b = (winnowing.winnow(prose(s, 70) + shared + prose(s + 1, 70), 30, 71)[0] for s in (20, 30))
    assert set(a) & set(b)


def test_short_texts_resemble_what_has_half_of_them():
    near = lambda a, b, sizes: winnowing.likeness(*(winnowing.prints_of(t, *sizes)[0] for t in (a, b)))
    for sizes in ((8, 16), (30, 71)):
        for n in range(2, 2 * sum(sizes) + 20):
            text, half = prose(n, 99)[:n], n // 2
            for filler in ("", "XYZ 0123456789 " * 20):
                assert near(text, text[: n - half] + filler[:half], sizes) > 0
                assert near(text, filler[:half] + text[half:], sizes) > 0
            assert near(text, text, sizes) == 1.0
        assert near("storehouse", "sea", sizes) == 0.0
    # A passage of 23 characters is found wherever it stands.
    for seed in range(50):
        shared = prose(seed, 9)[:23]
        a, b = (winnowing.winnow(f"{'0123456789'[:n]}{shared}{n}", 8, 16)[0] for n in (3, 9))
        assert set(a) & set(b)


def test_archives_hold_each_payload_once(spark):
    long, tricky = "<p>é</p>" * 30, "a\r\n\r\nWARC/1.1\r\n\r\n" * 9
    pages = {3: long, 1: long, 2: "short", 4: "short", 5: None, 6: tricky, 7: "", 8: tricky}
    rows = [(i, f"http://shop.example/{i}\r\nX: y", h, "z") for i, h in pages.items()] + [(9, None, long, None), (None, "u", long, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, original string")
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(warc.mark_revisits(frame), path, records_per_file=3)
    records = warc.read_archives(spark, path)
    found = {r["page_id"]: r for r in warc.resolve_revisits(records).collect()}
    assert {i: found[str(i)]["original_page"] for i in pages} == {**dict.fromkeys(pages), 3: "1", 8: "6"}
    for i, html in pages.items():
        data = (html or "").encode()
        assert found[str(i)]["payload_bytes"] == len(data) and found[str(i)]["payload_digest"] == hashlib.sha256(data).hexdigest()
    assert found["9"]["original_page"] == found[None]["original_page"] == "1"
    stored = {r["page_id"]: r["payload"] for r in records.where("record_type = 'response'").collect()}
    assert stored == {str(i): pages[i] or "" for i in (1, 2, 4, 5, 6, 7)}
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(warc.mark_revisits(frame.limit(0)), path)
    assert warc.read_archives(spark, path).count() == 0


def test_archives_are_bounded_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "_ARCHIVE_BYTES", 200_000)
    pages = {i: f"{i} " * (20_000 if i % 10 == 0 else 20) for i in range(60)}
    frame = spark.createDataFrame([(i, "u", h) for i, h in pages.items()], "page_id long, url string, html string").coalesce(1)
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(warc.mark_revisits(frame), path, records_per_file=40)
    sizes = [r["length"] for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert max(sizes) < 220_000 and len(sizes) < 10
    assert {r["page_id"]: r["payload"] for r in warc.read_archives(spark, path).collect()} == {str(i): h for i, h in pages.items()}


# Made-up credentials; none was ever valid.
KEY = "Zk3".ljust(40, "q")
SECRETS = {
    1: "é password = abcdefghijkl1 and TOKEN:short",
    2: f"id AKIA{'B' * 16} then {KEY} at https://store.example/x",
    3: f"only {KEY} at https://store.example/x",
    4: "hash " + "0a" * 10 + " password: secret = abcdefghijklmnop",
    5: f"id AKIA{'B' * 16} " + "word " * 100 + KEY,
    6: "nothing here",
    7: None,
}


def test_secrets_and_linked_parts(spark):
    frame = spark.createDataFrame([(i, t, 5, "k") for i, t in SECRETS.items()] * 2, "doc_id long, text string, row int, kind string")
    rows = secrets.find_secrets(frame).collect()
    found = {i: {tuple((s["kind"], s["start"], s["end"]) for s in r["secrets"]) for r in rs} for i, rs in by_id(rows).items()}
    assert len(rows) == 14 and all(len(f) == 1 for f in found.values())
    found = {i: f.pop() for i, f in found.items()}
    assert found[1] == (("assign", 2, 26),) and found[3] == found[6] == found[7] == ()
    assert found[2] == (("access", 3, 23), ("key", 29, 69), ("endpoint", 73, 96))
    assert found[4] == (("hex", 5, 25),) and found[5] == (("access", 3, 23),)
    clean = {r["doc_id"]: r for r in secrets.redact_secrets(frame).collect()}
    assert clean[1]["text"] == "é [SECRET] and TOKEN:short" and clean[3]["text"] == SECRETS[3] and clean[7]["text"] is None
    assert clean[2]["text"] == "id [SECRET] then [SECRET] at [SECRET]" and clean[2]["row"] == 5
    assert secrets.find_secrets(frame.limit(0)).count() == secrets.redact_secrets(frame.limit(0)).count() == 0


def test_checksums_are_of_little_endian_ids(docs):
    rows = packing.pack_documents(docs.where("doc_id = 10")).select(F.crc32("token_ids").alias("c")).collect()
    assert rows[0]["c"] == zlib.crc32(reference_ids("a").tobytes())


def test_join_with_frequent_and_rare_keys(spark, monkeypatch):
    from stockflow.llm import components

    monkeypatch.setattr(components, "FREQUENT_KEYS", 4)
    rows = spark.range(1000).select(F.when(F.col("id") < 700, 0).otherwise(F.col("id") % 50).alias("key"), "id")
    values = rows.groupBy("key").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    found = components.join_frequent(rows, values, "key")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(values.drop("n"), "key").collect()))
    assert components.join_frequent(rows.limit(0), values.limit(0), "key").count() == 0
