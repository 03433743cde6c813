"""Corpus operators against plain brute-force versions on small made-up documents."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tillwise.llm import (byte_dedup, components, embedding_dedup, encoding, exact_dedup,
                          joins, ngram_join, packing, pieces, quality, substring_dedup, token_files,
                          toxicity)
from tillwise.llm.suffix_array import suffix_array

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, kept string, score string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, copies, near copies and a shared passage."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéñ漢", k=rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, shared = text(200), text(40)
    texts = [None, "", " ", "\n\t ", "one", "One", "a b c d", "A b c d", "x" * 900, text(30_000)]
    texts += [base, base, base.replace(" ", "\n"), base + " " + text(3), text(4) + " " + base]
    texts += [f"{text(20)} {shared} {text(30)}" for _ in range(6)]
    texts += [text(rng.randint(1, 300)) for _ in range(30)]
    return [(k * 3, t, "en", "x", "y") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.select(
        "doc_id", *columns).collect()}


def test_exact_dedup_keeps_the_largest_id_and_remembers(spark, docs, rows, empty):
    index = exact_dedup.new_index()
    got = found(exact_dedup.add_to_index(docs, index), "keep_id", "group_size", "kept",
                "text_sha256")
    groups = {}
    for k, t, *_ in rows:
        groups.setdefault(t or "", []).append(k)
    assert got == {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest())
                   for t, g in groups.items() for k in g}
    later = spark.createDataFrame([(900, "one", "", "", ""), (901, "new", "", "", "")], SCHEMA)
    assert found(exact_dedup.add_to_index(later, index), "kept") == {900: (False,), 901: (True,)}
    assert exact_dedup.add_to_index(empty, index).count() == 0


def test_repeated_rows_leave_one(spark):
    """Made-up rows: one loaded twice, and two texts under one doc_id."""
    rows = [(1, "twice"), (1, "twice"), (2, "copy"), (2, "other"), (3, "copy"), (None, "twice")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = exact_dedup.one_of_each_text(docs).collect()
    assert sorted(map(tuple, kept)) == [(1, "twice"), (2, "other"), (3, "copy")]


def test_one_of_each_text_is_found_by_a_digest_index(spark, monkeypatch):
    index = exact_dedup.new_index()
    monkeypatch.setattr(exact_dedup, "new_index", lambda: index)
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id bigint, text string")
    assert exact_dedup.one_of_each_text(docs).count() == 2
    assert {bytes(r.digest): r.group_size for r in spark.table(index).collect()} == {
        hashlib.sha256(b"a").digest(): 2, hashlib.sha256(b"").digest(): 1}


def test_words_encode_as_they_do_in_the_text():
    encoder = encoding.encoder(encoding.tokenizer_file())
    texts = ["", " ", "a  b   c\n\n d \n e", "x  ", "\t\tq z", "it's <|endoftext|> they'll", "é　漢 ",
             "plain words\nand lines, too."]
    assert 50256 in np.frombuffer(encoder.encode(texts)[5], "<u4")  # the special token
    for text, ids in zip(texts, encoder.encode(texts)):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == whole


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), len(ids), bits) == ids).all()


def test_token_files_hold_every_document_in_order(spark, docs, rows, empty, tmp_path):
    path = encoding.tokenizer_file()
    token_files.write_token_files(docs, f"{tmp_path}/ids", path, end_id=2, shards=3)
    got = found(token_files.token_file_digests(spark, f"{tmp_path}/ids"), "start", "n_tokens",
                "ids_crc32")
    tokenizer, start, want = encoding.encoder(path).tokenizer, 0, {}
    for k, t, *_ in rows:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        want[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want
    token_files.write_token_files(empty, f"{tmp_path}/none", path, end_id=2)
    assert token_files.token_file_digests(spark, f"{tmp_path}/none").count() == 0


def test_documents_without_an_id_stay_apart(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (0, "d")], "doc_id bigint, text string")
    token_files.write_token_files(docs, f"{tmp_path}/ids", encoding.tokenizer_file(), end_id=2)
    got = token_files.token_file_digests(spark, f"{tmp_path}/ids").select("doc_id", "n_tokens")
    assert sorted(map(tuple, got.collect()), key=str) == [(0, 2), (None, 2), (None, 3)]


def test_packing_fills_sequences_without_gaps(docs, rows, empty):
    got = packing.pack_documents(docs).toPandas()
    assert set(got["doc_id"]) == {r[0] for r in rows}
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["length"].sum() <= 2048
        assert s["offset"].tolist() == [0, *s["length"].cumsum().tolist()[:-1]]
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 2048) + 1
    for _, d in got.sort_values("piece").groupby("doc_id"):
        assert d["start"].tolist() == [0, *d["length"].cumsum().tolist()[:-1]]
        assert (d["length"].iloc[1:] == 2048).all()
    assert packing.pack_documents(empty).count() == 0


def test_packed_sequences_hold_the_tokens(spark, docs, rows):
    again = docs.unionByName(docs.where("doc_id = 30"))  # a row that comes twice stays twice
    got = packing.pack_documents(again.unionByName(spark.createDataFrame(
        [(None, "no id", "", "", "")], SCHEMA))).toPandas()
    encode = encoding.encoder(encoding.tokenizer_file()).encode
    end = bytes(4)
    want = Counter(ids + end for ids in encode([t or "" for _, t, *_ in rows] + [rows[10][1],
                                                                                 "no id"]))
    whole = Counter(got[got["length"] < 2048].loc[lambda g: g["start"] == 0, "ids"].map(bytes))
    assert all(whole[ids] == n for ids, n in want.items() if len(ids) < 4 * 2048)
    long = got[got["doc_id"] == 27].sort_values("piece")
    assert b"".join(long["ids"]) == encode([rows[9][1]])[0] + end
    assert (got["ids"].map(len) == 4 * got["length"]).all()


def test_crossover_never_loses_an_item():
    rng = random.Random(2)
    lengths = sorted((rng.randint(500, 1100) for _ in range(300)), reverse=True)
    parents = [packing.Packing(lengths, 2048, []) for _ in range(2)]
    parents[0].best_fit(list(range(300)))
    parents[1].best_fit(list(range(0, 300, 2)))
    parents[1].best_fit(list(range(1, 300, 2)))
    child = packing.crossover(*parents, rng)
    assert sorted(i for b in child.bins for i in b) == list(range(300))
    assert max(child.fills) <= 2048


def test_near_copies_match_all_pairs(docs, rows, empty):
    sets = {}
    for k, t, *_ in rows:
        w = WORD.findall((t or "").encode().lower())
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    part = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
        if all(part[part[k]] == part[k] for k in part):
            break
    assert found(ngram_join.similar_documents(docs), "n_shingles", "component_id") == {
        k: (len(s), part[k]) for k, s in sets.items()}
    assert ngram_join.similar_documents(empty).count() == 0


def test_repeated_passages_are_cut(docs, rows, empty):
    words = {k: WORD.findall((t or "").encode()) for k, t, *_ in rows}
    first = {}
    for k, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), k)
    want = {}
    for k, w in words.items():
        gone = {i + j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < k
                for j in range(13)}
        want[k] = (len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    cut = substring_dedup.cut_repeated_passages(docs)
    assert found(cut.select("doc_id", "kept.*"), "n_removed", "text") == want
    assert sum(n for n, _ in want.values()) > 400
    assert substring_dedup.without_repeated_passages(empty).count() == 0


def test_repeated_strings_are_cut(docs, rows, empty):
    data = {k: (t or "").encode() for k, t, *_ in rows}
    seen = Counter(d[i:i + 200] for d in data.values() for i in range(len(d) - 199))
    want = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want[k] = (sum(gone), len(re.findall(b"\1+", gone)),
                   bytes(b for b, g in zip(d, gone) if not g))
    cut = byte_dedup.cut_repeated_strings(docs).select("doc_id", "kept.*")
    assert {k: (n, s, bytes(b)) for k, (n, s, b) in found(
        cut, "n_removed", "n_spans", "bytes").items()} == want
    assert byte_dedup.cut_repeated_strings(empty).count() == 0


def test_suffix_array_sorts_suffixes():
    rng = random.Random(3)
    for _ in range(500):
        text = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_pieces_decode_to_the_text(docs, rows, empty):
    path = encoding.tokenizer_file(name=pieces.PIECE_FILE)
    encoded = pieces.encode_pieces(docs, path)
    assert {k for k, (exact,) in found(encoded, "exact").items() if not exact} == set()
    texts = found(pieces.decode_pieces(encoded, path), "text")
    assert texts == {k: (t or "",) for k, t, *_ in rows}
    assert pieces.encode_pieces(empty, path).count() == 0


def test_best_cut_has_the_highest_score():
    path = encoding.tokenizer_file(name=pieces.PIECE_FILE)
    model = pieces.piece_model(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {library.id_to_piece(i): library.get_score(i) for i in range(259, 32_000)}

    def best(text):
        return max(((scores[text[:n]] + best(text[n:])) for n in range(1, len(text) + 1)
                    if text[:n] in scores), default=0.0 if not text else -1e9)

    for word in ("▁there", "▁cutting", "▁abcabc"):
        ids = model.best_cut(word)
        assert sum(library.get_score(i) for i in ids) == pytest.approx(best(word))


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    vectors = [(c + rng.standard_normal(16) * 0.06 * (k % 4)).astype("f4").tolist()
               for k, c in enumerate(np.repeat(centres, 8, axis=0))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], vectors[0]]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors + odd)] + [(900, vectors[0], None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r[0]: tuple(r)[1:] for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    sound = [(k, np.array(v, float), label) for k, v, label in rows
             if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    near = {k: {j for j, w, m in sound if j != k and m == label and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98}
            for k, v, label in sound}
    for k, _, _ in rows:
        reach, todo = {k}, [k]
        while todo:
            new = near.get(todo.pop(), set()) - reach
            reach |= new
            todo += new
        assert got[k] == (len(near.get(k, ())), min(reach), k == min(reach))
    assert sum(map(len, near.values())) > 100
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 90), (None, 3)]
    got = components.components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r[0]: r[1] for r in got.collect()} == {**{k: 1 for k in range(1, 41)}, 90: 90, 100: 90}


def test_models_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    rows = scored.select("toxic", "score", "predicted").toPandas()
    ranks, toxic = rows["score"].rank(), rows["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / toxic.sum() / (~toxic).sum()
    assert area > 0.9
    assert rows.loc[~toxic, "predicted"].mean() < 0.03
    kept = quality.quality_of_documents(spark, folder).join(labels, "doc_id").toPandas()
    assert kept.loc[kept["quality"] == 1, "kept"].mean() > 0.97
    assert kept.loc[kept["quality"] == 0, "kept"].mean() < 0.1


def test_models_take_odd_and_empty_tables(spark, docs, empty):
    labels = spark.createDataFrame([(3, 1, 1), (9, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    for table in (docs, empty):
        scores = toxicity.score(table, toxicity.fit(table, labels)).select("score").collect()
        assert len(scores) == table.count() and all(0 <= r[0] <= 1 for r in scores)
        assert quality.classify(table, labels.where("quality = 1")).count() == table.count()


def test_a_text_scores_the_same_in_any_company():
    rng = random.Random(8)
    texts = ["", "é", *["".join(rng.choices("ab é漢", k=rng.randint(1, 60))) for _ in range(60)]]
    alone = [toxicity.grams([t])[0] for t in texts]
    assert [len(a) for a in alone] == [len(t.lower().encode()) + 1 for t in texts]
    assert all((a == b).all() for a, b in zip(alone, toxicity.grams(texts)))
    model = toxicity.ToxicityModel(alone[:20], alone[20:], 0.2)
    scores = model.scores(texts)
    for k, text in enumerate(texts):
        for company in ([text], [text, "x"], ["x", text], ["y", text, "z"]):
            assert model.scores(company)[company.index(text)] == scores[k]


def test_risk_steps_follow_the_plain_risk():
    rng = np.random.default_rng(2)
    x, y, signs = rng.normal(size=(9, 3)), rng.normal(size=(30, 3)), set()
    loss = lambda z, label: np.log1p(np.exp(-z if label else z)).mean()
    for prior in (0.1, 0.9):
        for w in rng.normal(size=(20, 3)) * 3:
            clean = lambda v: loss(y @ v, 0) - prior * loss(x @ v, 0)
            signs.add(clean(w) >= 0)
            risk = (lambda v: prior * loss(x @ v, 1) + clean(v)) if clean(w) >= 0 else (lambda v: -clean(v))
            slope = [(risk(w + e) - risk(w - e)) / 2e-5 for e in np.eye(3) * 1e-5]
            assert np.allclose(toxicity.risk_step(w, x, y, prior), slope, atol=1e-5)
    assert signs == {True, False}


def test_columns_called_like_helpers_stay(spark):
    """Made-up rows whose extra columns have the names that the steps use inside."""
    docs = spark.createDataFrame([(1, "a", "r", "c", "n"), (2, "a", "r", "c", "n")],
                                 "doc_id bigint, text string, _row string, _cut string, ranges string")
    assert [tuple(r) for r in exact_dedup.one_of_each_text(docs).collect()] == [(2, "a", "r", "c", "n")]
    cut = substring_dedup.without_repeated_passages(docs)
    assert sorted(map(tuple, cut.collect())) == [(1, "a", "r", "c", "n"), (2, "a", "r", "c", "n")]


def test_perplexity_equals_a_plain_computation(spark, docs, rows):
    trusted = docs.where("doc_id % 2 = 0")
    ids = trusted.select("doc_id").where("doc_id % 5 > 0")
    assert found(joins.only_with(docs, ids, "doc_id"), "text") == {
        k: (t,) for k, t, *_ in rows if k % 2 == 0 and k % 5}
    counted = quality.count_grams(trusted)
    model = quality.train_bytes(counted)
    assert np.allclose((2.0 ** model.astype(float)).reshape(-1, 256)[::97].sum(1), 1, atol=0.01)
    words, left = quality.train_words(counted)
    got = found(quality.perplexities(docs, model, words, left), "perplexity")

    def spelling(data, a, b):
        return sum(float(model[data[k - 2] << 16 | data[k - 1] << 8 | data[k]])
                   for k in range(a, b))

    def grams(text):  # (two bytes before, word and closing byte), and where it lies
        data = b"\n\n" + text.encode() + b"\n"
        return data, [((data[m.start() - 2:m.start()], data[m.start():m.end() + 1]), m)
                      for m in WORD.finditer(data)]

    counts = Counter(g for k, t, *_ in rows if k % 2 == 0 for g, _ in grams(t or "")[1])
    n = Counter(counts.values())
    y = n[1] / (n[1] + 2 * n[2])
    cut = [min(k, max(0.1, k - (k + 1) * y * n[k + 1] / n[k])) for k in (1, 2, 3)]
    total, lost = Counter(), Counter()
    for (context, _), c in counts.items():
        total[context] += c
        lost[context] += cut[min(c, 3) - 1]
    for k, t, *_ in rows:
        if not t:
            assert got[k] == (None,)
            continue
        data, units = grams(t)
        bits = spelling(data, 2, len(data))
        for gram, m in units:
            if total[gram[0]]:
                spelt = spelling(data, m.start(), m.end() + 1)
                c, seen = counts[gram], total[gram[0]]
                share = (c - cut[min(c, 3) - 1]) / seen if c else 0
                rest = np.log2(lost[gram[0]] / seen) + spelt
                bits += (np.log2(share + 2.0 ** rest) if c else rest) - spelt
        assert got[k][0] == pytest.approx(2 ** (-bits / (len(data) - 2)), rel=1e-3)
