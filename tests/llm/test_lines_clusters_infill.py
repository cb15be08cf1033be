"""Shared lines, clusters and fill-in-middle texts against plain versions that hold everything in memory."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ordermart.llm import centroids, fill_in_middle, jobs, shared_lines

SCHEMA = "doc_id long, text string, n_lines string, row int"
NOTICE = "All rights reserved by the owner."
#: Made-up texts: shared lines in other cases and with outer blanks, marks, long and empty texts.
TEXTS = [f"a\n{NOTICE}\nb", f"  {NOTICE.upper()}\t\nc", f"{NOTICE}\nd\n{NOTICE}\n", None, "", "\n\n", "É" * 20 + "\n" + NOTICE[:19],
         "é" * 20, "É" * 20, " É" + "É" * 19 + "\r\nx", "has <P> in it\nand more", "x" * 200_000 + "\n" + "long line\n" * 30_000, "one line", NOTICE + "\v"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[0], (5, f"{NOTICE}\nsame id", "s", 1), (None, f"{NOTICE}\nno id", "s", 1)], SCHEMA).repartition(3)


def plain_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_unshared(rows):
    """(doc_id, lines, dropped lines, text left) for each (doc_id, text)."""
    split = [(d, (t or "").split("\n")) for d, t in rows]
    keys = [[plain_lower(line.strip(" \t\n\v\f\r")) for line in lines] for _, lines in split]
    holders = defaultdict(set)
    for (doc, _), found in zip(split, keys):
        for key in found:
            holders[key].add(-1 if doc is None else doc)
    out = []
    for (doc, lines), found in zip(split, keys):
        left = [line for line, key in zip(lines, found)
                if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc]
        out.append((doc, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:])))


@pytest.mark.parametrize("common", [1000, 2])
def test_shared_lines(spark, docs, monkeypatch, common):
    monkeypatch.setattr(shared_lines, "COMMON", common)
    left = shared_lines.without_shared_lines(docs)
    assert left.columns == [*docs.columns, "n_lines_", "n_dropped"]
    rows = left.collect()
    expected = plain_unshared([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert by_id((r["doc_id"], r["n_lines_"], r["n_dropped"], r["text"] or "") for r in rows) == by_id(expected)
    assert [r["text"] for r in rows if r["doc_id"] == 3] == [None]
    assert sum(n for _, _, n, _ in expected) > 5
    assert shared_lines.without_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines_of_all_documents(spark, sf0001):
    rows = [tuple(r) for r in jobs.table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    expected = [(d, n, dropped, sha256(t.encode()).hexdigest()) for d, n, dropped, t in plain_unshared(rows)]
    assert by_id(tuple(r) for r in jobs.unshared_lines(spark, sf0001).collect()) == by_id(expected)


def plain_clusters(vectors, clusters, rounds, seed):
    """Cluster and distance by id, and the centroids, with every distance computed."""
    whole = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in vectors.items()}
    drawn = sorted(whole, key=lambda i: sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    points = np.array([whole[i] for i in drawn])
    for turn in range(rounds + 1):
        found = {}
        for i, v in whole.items():
            distance = ((v - points) ** 2).sum(axis=1)
            found[i] = (int(distance.argmin()), int(distance.min()))
        if turn < rounds:
            for c in range(len(points)):
                members = [whole[i] for i, (cluster, _) in found.items() if cluster == c]
                if members:
                    points[c] = np.sum(members, axis=0) // len(members)
    return found, points


def test_clusters(spark):
    draw = np.random.default_rng(5)
    vectors = np.concatenate([draw.standard_normal((150, 8)), draw.integers(-1, 2, (150, 8)) / 256, np.zeros((5, 8))])
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist() + odd)], "vec_id long, embedding array<double>, cluster int").repartition(4)
    rows = centroids.clustered(table, clusters=12, rounds=3, size=8).collect()
    found, points = plain_clusters(dict(enumerate(vectors)), 12, 3, 2)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == found
    assert {r["inertia"] for r in rows} == {sum(d for _, d in found.values())}
    for r in rows:
        assert r["centroid"] == points[r["cluster"]].tolist()
        assert r["cluster_inertia"] == sum(d for c, d in found.values() if c == r["cluster"])
    assert centroids.clustered(table.limit(0), size=8).count() == 0
    assert centroids.clustered(table.where("vec_id < 3"), size=8).count() == 3


def test_nearest_passes_over_most_centroids():
    """Far fewer distances than pairs are computed for vectors that differ in their means."""
    draw = np.random.default_rng(6)
    points = draw.integers(-50, 50, (200, 16)) + 1000 * np.arange(200)[:, None]
    vectors = points[draw.integers(0, 200, 500)] + draw.integers(-60, 60, (500, 16))
    cluster, distance = centroids.nearest(vectors, centroids.Index.of(points))
    every = ((vectors[:, None, :] - points[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_infill(doc_id, text, rate, suffix_first, seed):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_infill(spark, docs, monkeypatch, rate):
    pieces = fill_in_middle.output_pieces(docs, rate=rate)
    given = [(r["doc_id"], r["text"]) for r in docs.collect()]
    expected = [(d, *plain_infill(d, t, rate, 50, 7)) for d, t in given]
    assert by_id(tuple(r) for r in fill_in_middle.output_texts(pieces).collect()) == by_id(expected)
    digests = [(*row[:-1], sha256(row[-1].encode()).hexdigest(), sha256((t or "").encode()).hexdigest())
               for row, (_, t) in zip(expected, given)]
    assert by_id(tuple(r) for r in fill_in_middle.round_trip_digests(pieces).collect()) == by_id(digests)
    assert fill_in_middle.round_trip_digests(fill_in_middle.output_pieces(docs.limit(0))).count() == 0


def test_chunks_keep_lines_whole():
    text = b"ab\ncd\n" + b"x" * 10 + b"\ny"
    assert list(fill_in_middle.line_chunks(text, 7)) == [b"ab\ncd\n", b"x" * 7, b"xxx\ny"]
    assert list(fill_in_middle.line_chunks(b"", 7)) == [b""]


def test_infill_of_all_documents(spark, sf0001):
    given = [tuple(r) for r in jobs.table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    expected = []
    for doc_id, text in given:
        *about, output = plain_infill(doc_id, text, 100, 50, 7)
        expected.append((doc_id, *about, sha256(output.encode()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    rows = [tuple(r) for r in jobs.infill_texts(spark, sf0001).collect()]
    assert by_id(rows) == by_id(expected) and {r[2] for r in rows} >= {"psm", "spm"}
