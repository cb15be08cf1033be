"""The operators on small tables with nulls, empty and long texts, repeated rows and clashing columns."""

import math
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import (contiguous_shards, hidden_markov, jobs, mixture_packing, piece_encoding, pseudonyms, quality_rules,
                           secret_ledger, simhash, token_blocks, vector_links)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, _node int, _spans int"
PROSE = "The quick brown fox jumps over the lazy dog while nine small birds watch from an old stone wall near the river today"
#: Invented credentials and personal data.
SECRET = 'set token = "abcdef0123456789abcdef01" now'
PRIVATE = "call +1 (212) 555-0100 or pay 4111 1111 1111 1111, not 4111 1111 1111 1112; from 10.0.0.1 on 2024-02-29 by ann.b7@example.org"
TEXTS = [PROSE, PROSE, PROSE + " again", None, "", "   ", SECRET, PRIVATE, "long " * 30_000, "x" * 50_000, "Ünï 漢字 <|endoftext|> it's\n\n#"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 == 0 else f"s{i % 2}", "s", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(jobs.tokenizer(jobs.WORD_TOKENIZER))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in enumerate(TEXTS)}


def test_token_table(spark, docs, empty, tmp_path):
    for name, table in (("all", docs), ("none", empty)):
        token_blocks.write_token_table(table, str(tmp_path / name), jobs.tokenizer(jobs.WORD_TOKENIZER), 2)
    assert token_blocks.read_token_table(spark, str(tmp_path / "none")).count() == 0
    rows = token_blocks.read_token_table(spark, str(tmp_path / "all")).orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == [None, 0, *range(len(TEXTS))]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    wanted = encoded(2)
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == wanted[r["doc_id"]] for r in rows[1:])


def test_packing(docs, empty):
    path = jobs.tokenizer(jobs.WORD_TOKENIZER)
    assert mixture_packing.pack_documents(empty, path, 1).count() == 0
    rows = mixture_packing.pack_documents(docs, path, 1, length=256, quantum=16).orderBy("sequence_id", "offset").collect()
    assert [r["sequence_id"] * 256 + r["offset"] for r in rows] == [0, *np.cumsum([r["length"] for r in rows])[:-1]]
    wanted = encoded(1)
    for r in rows:
        if r["doc_id"] is not None:
            assert np.frombuffer(r["ids"], "<u4").tolist() == wanted[r["doc_id"]][r["start"]:r["start"] + r["length"]]
    assert sum(r["length"] for r in rows if r["doc_id"] == 0) == 2 * len(wanted[0])


def test_small_sources_are_spread_evenly(spark):
    """2,000 sources of equal size, sorted by source."""
    table = spark.range(32_000).selectExpr("id AS doc_id", "concat('s', lpad(id div 16, 4, '0')) AS source", "repeat('some words ', 10) AS text")
    packed = mixture_packing.pack_documents(table.repartitionByRange(8, "source"), jobs.tokenizer(jobs.WORD_TOKENIZER), 1)
    last = packed.agg(F.max("sequence_id")).first()[0]
    quarter = F.floor(F.col("sequence_id") * 4 / (last + 1))
    places = packed.where("start = 0").groupBy((F.col("doc_id") / 16).cast("long").alias("source"), quarter.alias("q")).count()
    assert places.count() == 4 * 2000 and places.agg(F.min("count"), F.max("count")).first()[:] in {(a, b) for a in (2, 3) for b in (5, 6)}


def test_scores(docs, empty):
    assert hidden_markov.score_texts(empty, rounds=1).count() == 0
    rows = hidden_markov.score_texts(docs, rounds=1).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(r["score"] < 0 and r["base_score"] < 0 and r["n_known"] <= r["n_tokens"] for r in rows)
    assert {r["doc_id"]: r["held_out"] for r in rows if r["doc_id"] is not None} == {i: crc32(str(i).encode()) % 5 == 1 for i in range(len(TEXTS))}
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (3, 4, 5)} == {1}


def test_rare_words_have_state_probabilities(spark, monkeypatch):
    """Rare words follow the topic of the frequent ones, and the model knows it from its joined counts."""
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices([f"{'ab'[i % 2]}{n}" for n in range(3)], k=15) + pick.choices([f"{'xy'[i % 2]}{n}" for n in range(40)], k=15)))
            for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, "never seen")], "doc_id long, text string").repartition(3)
    whole = {r["doc_id"]: r for r in hidden_markov.score_texts(docs).collect()}
    monkeypatch.setattr(hidden_markov, "FREQUENT", 25)  # leaves x0 to y39 out
    joined = {r["doc_id"]: r for r in hidden_markov.score_texts(docs).collect()}
    counts = Counter(w for i, t in rows if crc32(str(i).encode()) % 5 != 1 for w in [*t.split(), ""])
    if crc32(b"400") % 5 != 1:
        counts.update(["never", "seen", ""])
    total = sum(counts.values())
    for i, text in rows:
        words = [*text.split(), ""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        for found in (whole[i], joined[i]):
            assert found["base_score"] == pytest.approx(base) and found["n_known"] == sum(w in counts for w in words)
    tested = [i for i in whole if whole[i]["held_out"] and i < 400]
    base, first, second = (sum(r[i][c] for i in tested) for r, c in ((whole, "base_score"), (whole, "score"), (joined, "score")))
    assert first > base * 0.9 and second - base > 0.8 * (first - base)


def test_near_copies(docs, empty):
    assert simhash.near_copies(empty).count() == 0 and simhash.without_near_copies(empty).count() == 0
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert found[0] == found[1] and found[0][1] == 0
    assert found[3] == found[4] == found[5] == ("0" * 16, 3)
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(0) == 1 and not {1, 4, 5} & set(ids)


def test_chain_of_links_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    from ordermart.llm.components import component_roots
    rows = component_roots(links.union(spark.createDataFrame([(1000, 1001)], "a long, b long"))).collect()
    assert {r["node"]: r["root"] for r in rows} == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000}


def test_pseudonyms(docs, empty):
    assert pseudonyms.pseudonymized(empty, "k").count() == 0
    changed = pseudonyms.pseudonymized(docs, "k")
    assert changed.columns == [*docs.columns, "n_replaced"]
    rows = {r["doc_id"]: r for r in changed.collect()}
    assert all(rows[i]["text"] == t and not rows[i]["n_replaced"] for i, t in enumerate(TEXTS) if t != PRIVATE)
    text = rows[TEXTS.index(PRIVATE)]["text"]
    assert rows[TEXTS.index(PRIVATE)]["n_replaced"] == 5 and "4111 1111 1111 1112" in text and "@example.org" in text
    assert not any(v in text for v in ("555-0100", "4111 1111 1111 1111,", "10.0.0.1", "2024-02-29", "ann.b7"))


def test_cards_next_to_other_numbers_are_replaced(spark):
    # Well-known trial card numbers, in made-up texts.
    texts = ["4111 1111 1111 1111 12/27", "4111 1111 1111 1111 5500 0000 0000 0004", "1234 4111 1111 1111 1111 123",
             "4111-1111-1111-1111 3782 822463 10005 99", "4111111111111111 5500000000000004", "no 12 4111 1111 1111 1112 7"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r for r in pseudonyms.pseudonymized(table, "k").orderBy("doc_id").collect()]
    assert [r["n_replaced"] for r in rows] == [1, 2, 1, 2, 2, 0]
    assert rows[0]["text"].endswith(" 12/27") and rows[2]["text"].startswith("1234 ") and rows[2]["text"].endswith(" 123")
    assert rows[3]["text"].endswith(" 99") and rows[5]["text"] == texts[5]
    assert not any(n in r["text"] for r in rows for n in ("1111 1111 1111 1111", "0000 0000 0004", "822463", "5500000000000004"))


def test_phones_and_dates_of_several_countries_keep_their_layout(spark):
    # Made-up numbers and dates.
    values = ["(212) 555-0100", "212-555-0100", "+33 1 23 45 67 89", "+34 612 34 56 78", "+34 91 234 56 78", "+49 30 1234567", "+49 (0)30 1234567", "01 23 45 67 89",
              "0612345678", "612 34 56 78", "612 345 678", "91 234 56 78", "030 1234567", "0171/2345678", "(089) 123456", "+12125550100",
              "29.02.2024", "02/29/2024", "29/02/2024", "2024-02-29", "1.3.2024", "03/01/2024"]
    stay = ["31.02.2024", "13/13/2024", "version 1.2.3", "12 345", "1.234.567", "2024"]
    table = spark.createDataFrame([(i, f"on {v} 12") for i, v in enumerate(values + stay)], "doc_id long, text string")
    rows = pseudonyms.pseudonymized(table, "k").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in rows] == [1] * len(values) + [0] * len(stay)
    new = [r["text"][3:-3] for r in rows]
    assert new[len(values):] == stay and all(r["text"].endswith(" 12") for r in rows)
    shape = [["".join("9" if c.isdigit() else c for c in v) for v in some] for some in (values[:16], new[:16])]
    assert shape[0] == shape[1]
    day, month, year = new[16].split(".")
    assert new[17:20] == [f"{month}/{day}/{year}", f"{day}/{month}/{year}", f"{year}-{month}-{day}"]


def test_dates_stay_different(spark):
    days = spark.range(3000).select(F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")), "dd/MM/yyyy").alias("d"))
    assert days.select(pseudonyms.permuted_date(F.col("d"), "k").alias("n")).distinct().count() == days.count()


def test_pseudonyms_are_one_to_one(spark):
    ids = spark.range(5000)
    numbers = ids.select(pseudonyms.permuted_number(F.col("id"), 100, 50, "k").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(5000))
    texts = ids.where("id < 1000").select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("t"))
    assert len({r["t"] for r in texts.collect()}) == 1000


def test_secrets(docs, empty, tmp_path):
    assert secret_ledger.find_secrets(empty).count() == 0
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in secret_ledger.find_secrets(docs).collect()}
    assert rows.pop(6) == [("assign", 4, 37), ("hex", 13, 37)] and not any(rows.values())
    hidden = secret_ledger.without_secrets(docs)
    texts = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert hidden.columns == docs.columns and texts[6] == 'set ' + "*" * 33 + '" now' and texts[0] == PROSE and texts[3] is None


def test_private_keys_are_hidden_whole(spark):
    # Made-up key text.
    lines = ["MIIEpAIBAAKCAQEA" + c * 48 for c in "abc"] + ["Zm9vYmE="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    keys = ["\n".join([begin, *lines, end]), "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", "", *lines, end]),
            "\\n".join([begin, *lines, end]), "\r\n".join([begin, *lines]), "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "", *lines]),
            "\n".join([begin, *["A" * 64] * 20_000, end]), begin]
    table = spark.createDataFrame([(i, f"a {k}\nThe next line stays.") for i, k in enumerate(keys)], "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in secret_ledger.without_secrets(table).collect()}
    assert texts == {i: f"a {'*' * len(k)}\nThe next line stays." for i, k in enumerate(keys)}


def test_tokens_and_passwords_of_services(spark):
    # Made-up values of each kind.
    found = {"service_token": ["ghp_" + "a1B2" * 9, "glpat-" + "x" * 20, "xoxb-123456789012-abcdef", "AIza" + "b" * 35, "sk_" + "live_" + "4" * 24],
             "bearer": ["Bearer " + "q.W-" * 8], "address_password": ["postgres://app:s3cr3t!@db.example.org"],
             "private_key": ["-----BEGIN PGP PRIVATE KEY BLOCK-----\n\nlQOYBF\n=ab12\n-----END PGP PRIVATE KEY BLOCK-----"]}
    clean = ["the bearer of good news", "https://example.org:8080/a@b", "mail ann@example.org", "task-" + "list-" * 8, "see ghp_short"]
    texts = [(kind, text) for kind, some in found.items() for text in some] + [(None, text) for text in clean]
    table = spark.createDataFrame([(i, f"a {text} b") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secret_ledger.find_secrets(table).collect()}
    assert [kind in got[i] if kind else not got[i] for i, (kind, _) in enumerate(texts)] == [True] * len(texts)


def test_a_new_ledger_path_starts_empty(docs, tmp_path):
    path = str(tmp_path / "new")
    assert secret_ledger.find_secrets(docs, path).count() == secret_ledger.find_secrets(docs, path).count() == len(TEXTS) + 2


def test_ledger_scans_each_pair_once(spark, docs, tmp_path):
    path = str(tmp_path / "ledger")
    first = secret_ledger.RULES[:1]
    secret_ledger.update_ledger(docs, path=None)
    spark.createDataFrame([], secret_ledger.LEDGER).write.parquet(path)
    secret_ledger.update_ledger(docs.where("doc_id = 6"), path, first)
    secret_ledger.update_ledger(docs.where("doc_id in (0, 6)"), path)
    again = secret_ledger.update_ledger(docs.where("doc_id in (0, 6)"), path)
    written = spark.read.parquet(path).selectExpr("blob", "explode(rules) as rule")
    assert written.count() == written.distinct().count() == 2 * len(secret_ledger.RULES)
    assert sorted(len(r["spans"]) for r in again.collect()) == [0, 2]


def test_vector_links(spark):
    base = np.random.default_rng(2).standard_normal((40, 16))
    near = base[:20] + 0.1 * np.random.default_rng(3).standard_normal((20, 16))
    vectors = np.concatenate([base, near, base[:5]]).tolist()
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = {r["vec_id"]: r for r in vector_links.linked_vectors(table).collect()}
    assert [rows[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(rows[40 + i]["component_id"] == i and not rows[40 + i]["kept"] for i in range(20))
    assert all(rows[len(vectors) + i]["n_links"] == 0 and rows[len(vectors) + i]["kept"] for i in range(len(odd)))
    assert vector_links.linked_vectors(table.limit(0)).count() == 0


def test_large_bucket_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    vectors = (np.ones((100, 8)) + 0.01 * np.random.default_rng(4).standard_normal((100, 8))).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert {(r["n_links"], r["component_id"]) for r in vector_links.linked_vectors(table).collect()} == {(99, 0)}


def test_quality(spark, docs, empty):
    labels = spark.createDataFrame([(0, 1), (None, 0), (7, None)], "doc_id long, quality int")
    assert quality_rules.judged(empty, labels).count() == 0
    rows = {r["doc_id"]: r for r in quality_rules.judged(docs, labels).collect()}
    assert rows[0]["kept"] and not rows[3]["kept"] and rows[3]["n_words"] == 0
    assert rows[8]["n_repeat_words"] == 30_000 and rows[8]["base_failed"]
    kept = quality_rules.without_poor_documents(docs, labels)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 0, 1, 2, 7]


def test_cutoffs_keep_good_documents(spark):
    faults = [f"0 as {r}" for r in quality_rules.RULES[1:]]
    labelled = spark.range(4000).selectExpr("'en' as stratum", "int(id % 2) as quality", "if(id % 2 = 1, 40, 400) as symbols", *faults)
    cutoffs = {r["rule"]: r["cutoff"] for r in quality_rules.fit_cutoffs(labelled).collect()}
    assert cutoffs["symbols"] == 50 and quality_rules.fit_cutoffs(labelled.limit(40)).count() == 0


def test_some_90_good_labels_a_language_suffice(spark):
    faults = [f"0 as {r}" for r in quality_rules.RULES[1:]]
    labelled = spark.range(4 * 90).selectExpr("cast(id % 4 as string) as stratum", "1 as quality", "10 as symbols", *faults)
    cutoffs = quality_rules.fit_cutoffs(labelled).where("rule = 'symbols'").collect()
    assert {r["stratum"]: r["cutoff"] for r in cutoffs} == dict.fromkeys("0123", 30)


def test_shards(docs, empty):
    assert contiguous_shards.write_shards(empty, 4).count() == 0
    placed = contiguous_shards.write_shards(docs, 4)
    assert placed.columns == [*docs.columns, "shard_", "slot"]
    rows = placed.collect()
    assert len(rows) == len(TEXTS) + 2 and len({r["shard_"] for r in rows if r["text"] == PROSE}) == 1
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard_"] == shard)
        assert slots == list(range(len(slots)))


def test_pieces(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    assert piece_encoding.encode_texts(empty, path).count() == 0
    rows = piece_encoding.decode_ids(piece_encoding.encode_texts(docs, path), path).collect()
    assert {r["doc_id"]: r["text"] for r in rows if r["doc_id"] is not None} == {i: t or "" for i, t in enumerate(TEXTS)}
