"""Token alignment, ranked search and mixture packing against plain versions."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm import alignment, mixture_packing, ranked_search
from tillwise.llm.encoding import tokenizer_file
from tillwise.llm.pieces import PIECE_FILE

SCHEMA = "doc_id bigint, text string, source string, rank string, ids string, item string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, repeated rows, a hot source and columns with clashing names."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ漢TION", k=rng.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [None, "", " ", "\n\t ", "one", "One  two", "a\r\nb", "x ▁ y", "<|endoftext|> z", "\0a b",
             "tab\t then", "ends ", " begins", "ünï　wide", "k" * 3000, text(9000), text(50)]
    texts += [texts[-1]] * 3 + [text(rng.randint(1, 400)) for _ in range(60)]
    rows = [(k * 3, t, "hot" if k % 3 else rng.choice(["a", "b", None]), "r", "i", "j")
            for k, t in enumerate(texts)]
    return rows + [rows[16], (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_merge_pieces_give_what_one_merge_gives():
    rng = np.random.default_rng(1)
    for work in (1, 2, 3, 7, 1000):
        for _ in range(60):
            n = rng.integers(1, 40)
            a, b = (np.append(np.flatnonzero(rng.random(n) < p), n) for p in rng.random(2))
            got = [x.tolist() for x in alignment.overlaps(a, b, work)]
            links = [(i, j) for i in range(len(a)) for j in range(len(b))
                     if max(a[i - 1] if i else -1, b[j - 1] if j else -1) < min(a[i], b[j])]
            assert list(zip(*got[:2])) == links
            assert list(zip(*got[2:])) == [(i, j) for i, j in links if a[i] == b[j]]
            path = alignment.merge_path(a, b, work)
            assert np.diff(path.sum(1)).max() <= work and path[-1].tolist() == [len(a), len(b)]


def test_alignment_equals_a_plain_merge(docs, rows):
    path_a, path_b = tokenizer_file(), tokenizer_file(name=PIECE_FILE)
    a_model, b_model = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a_model.encode_special_tokens = True
    pair = alignment.TokenizerPair(path_a, path_b)
    plain, counts = [], Counter()
    for doc_id, text, *_ in rows:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(pair.bytes_b[i] for i in b) != (" " + text).encode() if text else True:
            a, b = [], []
        ends_a = list(itertools.accumulate(int(pair.size_a[i]) for i in a))
        ends_b = list(itertools.accumulate(len(pair.bytes_b[i]) for i in b))
        i = j = 0
        links, groups, open_a, open_b = [], [], [], []
        while i < len(a):
            links.append((a[i], b[j]))
            step_a, step_b = ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i]
            open_a += [str(a[i])] * step_a
            open_b += [str(b[j])] * step_b
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(",".join(open_a) + "|" + ",".join(open_b))
                open_a, open_b = [], []
        counts.update(set(links))
        plain.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = Counter((k, a, b, g, len(links), sum(counts[x] == most[x[0]] for x in links),
                    sum(counts[x] for x in links), groups) for k, a, b, g, links, groups in plain)
    got = alignment.with_pair_counts(alignment.align_tokens(docs)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert Counter(map(tuple, got.collect())) == want
    assert sum(k[1] == 0 for k in want.elements()) == 3  # null, empty and the literal U+2581
    assert alignment.with_pair_counts(alignment.align_tokens(docs.limit(0))).count() == 0


def test_search_ranks_as_a_plain_sum(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 4)  # several bundles
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 5000)  # several blocks
    find = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    terms = lambda t: find((t or "").translate(lower))
    items = [(1, rows[20][1]), (2, "one ONE two"), (3, None), (4, ""), (5, "nowhere"),
             (6, rows[16][1]), (6, "begins"), (None, "wide É")]
    held = [(k, Counter(terms(t))) for k, t, *_ in rows if k is not None]
    held = [(k, c) for k, c in held if c]
    n_docs, n_all = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    want = []
    for item, text in items:
        scores = []
        for k, c in held:
            m = 25 + 75 * c.total() * n_docs // n_all
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c), k))
        want += [(item, r, k, -s) for r, (s, k) in enumerate(sorted(scores)[:10], 1) if s < 0]
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    assert Counter(map(tuple, ranked_search.search(docs, queries).collect())) == Counter(want)
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("total", [1, 5, 64, 65, 200])
def test_last_sequences_are_powers_of_two(total):
    places = [mixture_packing.sequence_at(p, total, 64) for p in range(total)]
    for number, (key, held) in enumerate(itertools.groupby(places)):
        length = len(list(held))
        assert key == (number, key[1], key[1] + length)
        assert length == 64 or length.bit_count() == 1 and key[1] >= total // 64 * 64


def test_queues_empty_in_proportion():
    assert mixture_packing.phases([0, 70, 30], [0, 70, 30]) == [[(0, 0), (0, 70), (0, 30)]]
    assert mixture_packing.phases([5, 60, 30], [0, 1, 1]) == [
        [(0, 0), (0, 30), (0, 30)], [(0, 0), (30, 30), (30, 0)], [(0, 5), (60, 0), (30, 0)]]
    assert mixture_packing.phases([0, 0], [0, 0]) == []


@pytest.mark.parametrize("targets", [None, {"a": 0.5, "hot": 0.2}])
def test_windows_hold_the_mixture(docs, rows, targets):
    got = mixture_packing.pack_mixture(docs, targets, window=1024, segment=8192).toPandas()
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum().tolist()[:-1]]
        assert int(s["length"].sum()).bit_count() == 1
    assert (got["ids"].map(len) == 4 * got["length"]).all()
    model = Tokenizer.from_file(tokenizer_file(name=mixture_packing.WORD_BPE_FILE))
    want = {k: np.array(model.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
            for k, t, *_ in rows}
    once = got[got["doc_id"] != 48]
    for doc_id, pieces in once.sort_values("start").groupby("doc_id", dropna=False):
        ids = want[None if math.isnan(doc_id) else doc_id]
        assert b"".join(pieces["ids"]) == ids and (pieces["doc_tokens"] == len(ids) // 4).all()
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
    assert got.loc[got["doc_id"] == 48, "length"].sum() == 2 * len(want[48]) // 4
    source = {k: s for k, _, s, *_ in rows}
    hot = got[[source[None if math.isnan(k) else k] == "hot" for k in got["doc_id"]]]
    share = hot.groupby("sequence_id")["length"].sum() / 1024
    goal = 0.2 if targets else hot["length"].sum() / got["length"].sum()
    assert (share[:8] - goal).abs().max() < 0.3 and abs(share[:8].mean() - goal) < 0.05


def test_mixture_of_an_empty_table(docs):
    assert mixture_packing.pack_mixture(docs.limit(0)).count() == 0


def test_digests_stand_for_the_pieces(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = mixture_packing.pack_mixture(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    want = Counter((r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in packed.collect())
    got = mixture_packing.mixed_sequences(spark, str(tmp_path))
    assert Counter(map(tuple, got.select("doc_id", "start", "ids_crc32").collect())) == want
    report = alignment.alignment_report(spark, str(tmp_path)).select("doc_id", "groups_sha256")
    aligned = alignment.align_tokens(docs).collect()
    assert Counter(map(tuple, report.collect())) == Counter(
        (r["doc_id"], r["groups"] and hashlib.sha256(r["groups"].encode()).hexdigest())
        for r in aligned)
