"""The operators' inner methods against plain brute force on small random input."""

import itertools
import os
import random
import re
import struct
from itertools import accumulate, chain

import numpy as np
import pytest

from ordermart.llm import contiguous_shards, hidden_markov, jobs, mixture_packing, piece_encoding, quality_rules, simhash, token_blocks, token_ids

rng = np.random.default_rng(5)


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 3000])
@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2 ** 32])
def test_blocks_round_trip(size, high):
    ids = rng.integers(0, high, size, dtype=np.uint64).astype(np.uint32)
    ids[rng.random(size) < 0.05] = 2 ** 32 - 1
    assert (token_blocks.unpack(token_blocks.pack(ids), size) == ids).all()


def test_ids_by_word_are_those_of_whole_texts():
    encoder = token_ids.TextEncoder(jobs.tokenizer(jobs.WORD_TOKENIZER), cache_bytes=20_000)
    pick = random.Random(7)
    # Made up for the test: letters, signs and marks that a tokenizer may bind to their neighbours.
    signs = [*map(chr, range(1, 0x250)), *"''<|>.,12\u0338\u0301\u2014\u03b1\u4e2d\u212a" * 5, *"abcde\u00e9 " * 20]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(5000)] + ["A <|endoftext|> b", "<|ENDOFTEXT|>"]
    wanted = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids for text in texts for ids in encoder.encode([text.encode()])] == wanted


def test_accented_words_need_no_pass_of_the_whole_tokenizer(monkeypatch):
    encoder = token_ids.TextEncoder(jobs.tokenizer(jobs.WORD_TOKENIZER))
    wanted = encoder._ids(["d\u00e9j\u00e0 gr\u00f6\u00dfe"])
    monkeypatch.setattr(encoder, "_ids", None)
    assert encoder.encode(["D\u00e9j\u00e0 gr\u00f6\u00dfe".encode()]) == wanted


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_close_fingerprints(size):
    points = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
    near = points[:size // 2] ^ (np.uint64(1) << rng.integers(0, 64, size // 2).astype(np.uint64))
    crowd = np.full(size // 4, 99, np.uint64)
    for _ in range(4):
        crowd ^= np.uint64(1) << rng.integers(0, 64, len(crowd)).astype(np.uint64)
    points = np.unique(np.concatenate([points, near, crowd]))
    a, b = simhash.close_pairs(points, np.ones(len(points), bool), 2)
    wanted = np.argwhere(np.triu(simhash.distance(points[:, None], points[None, :]) <= 2, 1))
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == set(map(tuple, wanted.tolist()))


def test_shard_search_equals_search_over_all_groups():
    pick = random.Random(3)
    for _ in range(200):
        sizes = [pick.choice([1, 3, pick.randint(1, 40), 900 if pick.random() < 0.03 else 2]) for _ in range(pick.randint(1, 200))]
        shards, ends = pick.randint(1, 16), [0, *accumulate(sizes)]
        ranges = [(a << 8, 8, sum(sizes[a:a + 16]), min(2, len(sizes[a:a + 16]))) for a in range(0, len(sizes), 16)]
        while wanted := contiguous_shards.open_ranges(ranges, shards):
            split = [(x << 8, 8, sizes[x], 1) for i in wanted for x in range(ranges[i][0] >> 8, min(len(sizes), (ranges[i][0] >> 8) + 16))]
            ranges = sorted([r for i, r in enumerate(ranges) if i not in wanted] + split)
        best = contiguous_shards.smallest_capacity(ends, shards)
        assert contiguous_shards.smallest_capacity([0, *accumulate(r[2] for r in ranges)], shards) == best
        cuts = [0, *contiguous_shards.even_cuts(ends, best, shards), len(sizes)]
        assert len(cuts) == shards + 1 and all(0 <= ends[b] - ends[a] <= best for a, b in zip(cuts, cuts[1:]))


def test_packing_places_every_token_once_in_the_target_mixture():
    totals = np.array([60_000, 30_000, 10_000])
    schedule = mixture_packing.Schedule(totals, totals / totals.sum(), 1000, 50)
    queue = np.repeat(np.arange(3), totals)
    place = schedule.positions(queue, np.concatenate([np.arange(n) for n in totals]))
    assert (np.sort(place) == np.arange(totals.sum())).all()
    shares = np.stack([np.bincount(place[queue == q] // 1000, minlength=100) for q in range(3)])
    assert (np.abs(shares[:, :-1] - np.array([[600], [300], [100]])) <= 150).all()


@pytest.mark.parametrize("stretch", [512, 1, 2])
def test_hidden_markov_counts_and_likelihood(monkeypatch, stretch):
    monkeypatch.setattr(hidden_markov, "STRETCH", stretch)  # cuts between stretches must change nothing
    moves, start, emits = rng.random((2, 2)) + 0.1, np.array([0.3, 0.7]), rng.random((3, 2)) + 0.1
    model = hidden_markov.Model(start, moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
    texts = [rng.integers(0, 3, n).astype("i4") for n in (6, 4, 4, 1)]
    got = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    want, logs = (np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))), []
    hidden_markov.expected_counts(model, texts, *got)
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        chance = [model.start[p[0]] * np.prod([model.moves[a, b] for a, b in zip(p, p[1:])]) * np.prod(model.emits[text, list(p)]) for p in paths]
        logs.append(np.log10(sum(chance)))
        for path, share in zip(paths, np.array(chance) / sum(chance)):
            want[0][path[0]] += share
            for a, b in zip(path, path[1:]):
                want[1][a, b] += share
            np.add.at(want[2], (text, list(path)), share)
    assert np.allclose(hidden_markov.forward(model, texts)[0], logs)
    assert all(np.allclose(a, b) for a, b in zip(got, want))


def test_streaming_search_finds_the_best_pieces():
    model = piece_encoding.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def best(text):
        scores = [0.0]
        for end in range(1, len(text) + 1):
            found = [scores[end - 1] + model.byte_score * len(text[end - 1].encode())]
            found += [scores[a] + model.score[text[a:end]][0] for a in range(max(0, end - model.longest), end) if text[a:end] in model.score]
            scores.append(max(found))
        return scores[-1]

    pick = random.Random(1)
    parts = ["the", "a", "ing", "ß", "  ", " ", "漢", "\n", "é", "tion", "zz", "x"]
    for length in [0, 1, 5, 60, 400]:
        text = "".join(pick.choice(parts) for _ in range(length))
        ids = np.frombuffer(model.encode(text), "<i4")
        assert model.decode(ids).decode() == text
        marked = piece_encoding.SPACE + text.replace(" ", piece_encoding.SPACE) if text else ""
        for found in (ids.tolist(), list(chain.from_iterable(model.search(marked)))):
            cost = sum(model.byte_score if i in model.bytes.values() else model.score[model.pieces[i]][0] for i in found)
            assert cost == pytest.approx(best(marked))


def test_a_comma_makes_no_new_word():
    model = piece_encoding.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "größe größe, größe. größe%%% (größe) größe,\n größe"
    ids = np.frombuffer(model.encode(text), "<i4").tolist()
    assert ids == list(chain.from_iterable(chain.from_iterable(map(model.search, re.findall("▁+[^▁\n]*|\n|[^▁\n]+", "▁" + text.replace(" ", "▁"))))))
    assert "▁größe" in model.known and not {"▁größe,", "▁größe."} & set(model.known)


def test_binomial_tail():
    exact = sum(0.9 ** (20 - k) * 0.1 ** k * c for k, c in ((0, 1), (1, 20), (2, 190)))
    assert quality_rules.tail(2, 20, 0.1) == pytest.approx(exact)
    assert quality_rules.tail(0, 0, 0.1) == 1.0
