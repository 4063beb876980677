"""Each operator against a plain version of its rule, on rows that the tests make up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from airgrid.llm import (bpe, decontaminate, langid, licenses, lines, quality, repeats, simhash,
                         warc)

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=3 + i % 5)) for i in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_quality_counts(docs_of):
    texts = [None, "", " \n ", "a b c a b c a b c", "x # $\nx # $\n\n\n", prose(1, 80) + "\n" + prose(1, 80), "é " * 60]
    rows = {r["doc_id"]: r for r in quality.with_features(docs_of(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {k + o for k, t in enumerate(triples) if triples.count(t) > 1 for o in range(3)}
        full = [x for x in (text or "").split("\n") if x.strip()]
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"], rows[i]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(full) - len(set(full)))


def test_quality_cutoffs_need_enough_good_documents(spark, docs_of):
    good, bad = prose(2, 60), " ".join(f"{w} #" for w in prose(3, 60).split())
    for n, rejects in ((2000, True), (20, False)):
        docs = docs_of([(i, bad if i % 10 == 0 else good) for i in range(n)])
        labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(n)], "doc_id long, quality int")
        features = quality.with_features(docs)
        kept = quality.judge(features, quality.calibrate(features, labels)).where("kept").count()
        assert kept == (n * 9 // 10 if rejects else n)


def test_lines_stay_with_the_smallest_id(docs_of):
    long = "A line that Many share"
    rows = [(5, f"{long}\nown five"), (1, f" {long.upper()}\t\n{long}\nshort"), (9, long), (9, long), (None, long),
            (7, None), (8, ""), (3, f"x\n\n{long}\nshort\nshort")]
    got = sorted(((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_dropped"]) for r in
                  lines.drop_repeated_lines(docs_of(rows), batches=5).collect()), key=str)
    assert got == sorted([(5, "own five", 2, 1), (1, rows[1][1], 3, 0), (9, "", 1, 1), (9, "", 1, 1), (0, long, 1, 0),
                          (7, None, 1, 0), (8, "", 1, 0), (3, "x\n\nshort\nshort", 5, 1)], key=str)
    assert lines.drop_repeated_lines(docs_of([])).count() == 0


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(0)
    a = rng.integers(-2**63, 2**63 - 1, 500, dtype=np.int64)
    b = a.copy().view(np.uint64)
    for i in range(len(b)):
        for bit in rng.choice(64, 4, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*map(np.ndarray.tolist, simhash.bucket_keys(x)))) for x in (a, b.view(np.int64))]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(500))


def test_near_duplicate_components(docs_of):
    base = prose(4, 400)
    rows = [(4, base), (2, base), (9, base + " end"), (5, prose(5, 300)), (7, None), (6, ""), (7, None), (None, base)]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs_of(rows)).collect()}
    assert got == {4: 2, 2: 2, 9: 2, 5: 5, 7: 6, 6: 6, None: 2}
    assert simhash.near_duplicates(docs_of([])).count() == 0


def test_documents_are_told_apart_by_id_and_text(spark, docs_of, tmp_path):
    item, copied, other = prose(20, 40), prose(21, 300), prose(22, 300)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"{prose(23, 50)} {item}"
    rows = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    docs = docs_of([(1, copied), (1, other), (1, copied), (2, copied), (None, other), (None, leak), (None, leak)])
    assert rows(simhash.first_of_each_group(spark, docs, "")) == sorted([(1, copied), (1, other), (None, leak)], key=str)
    docs = docs_of([(0, copied), (1, leak), (1, other), (None, leak), (None, copied)])
    assert rows(decontaminate.without_leaks(spark, docs, str(tmp_path))) == sorted(
        [(0, copied), (1, other), (None, copied)], key=str)


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    f = np.unique(rng.integers(0, 1 << 14, 60, dtype=np.int64) << 49)

    def parts(links):
        root = {int(x): int(x) for x in f}
        for _ in f:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(int(a), int(b)) for a in f for b in f if bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") <= 2]
    assert parts(simhash.joining_links(f, 2)) == parts(every)


def test_edit_distance_to_a_beginning():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return min(row)

    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(1, 12)) for _ in range(2))
        assert decontaminate.edit_distance(a, b) == plain(a.tolist(), b.tolist())


def test_leaks_are_found_under_edits(spark, docs_of):
    items = [(i, prose(100 + i, 12 + i)) for i in range(30)]
    edited = [" ".join(w for k, w in enumerate(t.split()) if k != 7) for _, t in items]
    docs = docs_of([(i, f"{prose(200 + i, 50)} {t} {prose(300 + i, 50)}") for i, t in enumerate(edited)]
                   + [(100, prose(7, 5000)), (101, None), (102, ""), (103, items[3][1].upper())])
    bench = spark.createDataFrame([*items, (50, None), (51, "two words"), (None, "x"), items[0]], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert (103, 3) in found
    assert {i for i, _ in found} <= {*range(30), 103}
    assert len({(i, i) for i in range(30)} & found) >= 0.9 * 30


@pytest.mark.parametrize("place", ["start", "middle", "end", "spread"])
def test_leaks_are_found_wherever_the_edits_are(place):
    rng = random.Random(4)
    items, texts, want = [], [], []
    for i, n in enumerate([5, 8, 10, 14, 25, 31, 50, 64, 130]):
        words = prose(600 + i, n).split()
        items.append(decontaminate.tokens(" ".join(words)))
        k = n // 5
        for j in {"start": range(k), "middle": range(n // 2 - k // 2, n // 2 - k // 2 + k), "end": range(n - k, n),
                  "spread": rng.sample(range(n), k)}[place]:
            words[j] = f"new{j}"
        texts.append(f"{prose(700 + i, 40)} {' '.join(words)} {prose(800 + i, 40)}")
        text = decontaminate.tokens(texts[-1])
        edits, start = min((decontaminate.edit_distance(items[-1], text[s:s + n + k]), s) for s in range(len(text)))
        want.append((i, i, start, edits))
    assert decontaminate.find_in_batch(texts, items, decontaminate.build_pieces(items)) == want


@pytest.mark.parametrize("length", [256, 400])
def test_repeated_strings(docs_of, length, monkeypatch):
    shared = prose(8, 200)
    texts = [prose(9, 50) + shared, shared[100:] + prose(10, 90), "z" * 1000, None, "", prose(11, 100), prose(11, 100),
             prose(12, 30) + shared[:length], shared[:length - 1]]
    data = [(t or "").encode() for t in texts]
    seen = [d[i:i + length] for d in data for i in range(len(d) - length + 1)]
    twice = {s for s in seen if seen.count(s) > 1}
    want = {}
    for i, d in enumerate(data):
        gone = {k + o for k in range(len(d) - length + 1) if d[k:k + length] in twice for o in range(length)}
        want[i] = (len(d), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(d) if k not in gone))
    for many in (0, 1000):
        monkeypatch.setattr(repeats, "MANY_CONTEXTS", many)
        got = {r["doc_id"]: (r["n_bytes"], r["n_spans"], bytes(r["kept"]))
               for r in repeats.remove_repeats(docs_of(enumerate(texts)), length).collect()}
        assert got == want


def test_bpe_chunks_give_the_ids_of_the_whole_text(docs_of):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = bpe.ranks_path()
    texts = [None, "", "don't  stop \n\n now é日本語 " * 30, "a" * 500, " " * 500 + "x", prose(13, 300), "1 22  333\t\t4" * 40]
    out = bpe.decode(bpe.encode(docs_of([*enumerate(texts), (5, texts[5])]), path, 64, 16), path).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        text = texts[r["doc_id"]] or ""
        assert list(r["ids"]) == bpe.encoding(path).encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text


def test_bpe_chunks_may_end_anywhere(docs_of):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = bpe.ranks_path()
    texts = ["x" * n + gap + "word 12" * 30 for n in range(56, 66) for gap in ("\n\n", "\t\t", "   ", " \n ", "'re", "\u2003\u2003")]
    for r in bpe.encode(docs_of(enumerate(texts)), path, 64, 16).collect():
        assert list(r["ids"]) == bpe.encoding(path).encode_ordinary(texts[r["doc_id"]])


def test_tokens_are_compared_with_their_text(docs_of, spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = bpe.with_tokens(spark, docs_of([(0, None), (1, ""), (2, "é日本語  now\n")]), "").collect()
    assert [r["restored"] for r in rows] == [True] * 3


def test_language_by_compression(docs_of):
    text = {"aa": lambda i: prose(i, 80), "bb": lambda i: prose(i, 80).translate(str.maketrans("abcdefgh", "stuvwxyz"))}
    learnt = {k: "\n".join(f(i) for i in range(20)).encode() for k, f in text.items()}
    docs = docs_of([(0, text["aa"](50)), (1, text["bb"](51)), (2, None), (3, "12 !"), (None, "")])
    got = {r["doc_id"]: r["lang_pred"] for r in langid.identify(docs, learnt).collect()}
    assert got == {0: "aa", 1: "bb", 2: "und", 3: "und", None: "und"}


def test_license_notices(docs_of):
    ordinary = [prose(500 + i, 20) for i in range(200)]
    docs = docs_of([(0, ordinary[0] + "\nReleased under the MIT License.\n"), (1, ordinary[1]), (2, None), (3, ""),
                    (4, "Licensed under the Apache License, Version 2.0."), (5, "You need a driving license.")])
    got = {(r["doc_id"], r["line"], r["family"], r["confirmed"]) for r in
           licenses.find_licenses(docs, licenses.train(ordinary)).collect()}
    assert got == {(0, 1, "mit", True), (4, 0, "apache", True)}


def test_notices_of_no_known_family_are_unknown(docs_of):
    ordinary = [prose(500 + i, 20) for i in range(200)]
    notices = ["All rights reserved.", "Released under the ISC License.", "Licensed under the Eclipse Public License 2.0.",
               "© 2021 Example Press", "Licensed under CC BY-ND 4.0."]
    docs = docs_of([*enumerate(notices), (5, "Licensed under CC BY 4.0."), (6, "The license fee is due every year."),
                    (7, ordinary[0])])
    got = {r["doc_id"]: (r["family"], r["confirmed"]) for r in
           licenses.find_licenses(docs, licenses.train(ordinary)).collect()}
    assert got == {**{i: ("unknown", False) for i in range(5)}, 5: ("cc-by", True)}


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_archives_round_trip(spark, tmp_path, split_bytes):
    # Pages that carry archive headers of their own, made up for the test.
    fake = "a WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\n WARC/1.0\r\n\r\n"
    html = [None, "", "x" * 120, "x" * 120, fake, "é\r\n\r\n" * 50, "WARC/1.0\r\n" * 3, "y"]
    pages = spark.createDataFrame([(i, "u\nv", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "out"), compression="none")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        records = warc.read_archives(spark, str(tmp_path / "out")).withColumn("id", warc.header_field("WARC-Record-ID"))
        got = {r["id"]: bytes(r["payload"]).decode() for r in records.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"<urn:page:{i}>": "" if i == 3 else h or "" for i, h in enumerate(html)}


def test_archive_report(spark, tmp_path):
    long = "p" * 100
    rows = [(5, long), (3, long), (3, long), (9, long), (1, "short"), (2, "short"), (4, None), (6, "é" * 50), (7, "é" * 50),
            (8, "é" * 49), (3, "q" * 300), (10, "q" * 300), (11, "a\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n" * 9)]
    schema = "page_id long, url string, html string, header int"
    for name, given in (("full", rows), ("empty", [])):
        (tmp_path / name).mkdir()
        spark.createDataFrame([(i, None, h, 1) for i, h in given], schema).write.parquet(str(tmp_path / name / "pages.parquet"))
        want = []
        for i, html in given:
            html = html or ""
            data = html.encode()
            first = min(j for j, h in given if (h or "") == html)
            again = len(data) >= 100 and i != first
            want.append((i, len(data), sha(data), "revisit" if again else "response", first if again else None))
        got = warc.archive_report(spark, str(tmp_path / name)).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_only_http_records_lose_http_headers(spark, tmp_path):
    # Records made up for the test.
    blocks = [("warcinfo", "application/warc-fields", "software: x\r\n"), ("conversion", "text/plain", "one\r\n\r\ntwo\r\n\r\n"),
              ("resource", None, "plain"), ("response", "application/http; msgtype=response", "HTTP/1.1 200 OK\r\n\r\nbody")]
    records = [f"WARC/1.0\r\nWARC-Type: {kind}\r\n" + (f"Content-Type: {mime}\r\n" if mime else "")
               + f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n" for kind, mime, block in blocks]
    (tmp_path / "a.warc").write_bytes("".join(records).encode())
    got = {r["kind"]: bytes(r["payload"]).decode() for r in
           warc.read_archives(spark, str(tmp_path)).withColumn("kind", warc.header_field("WARC-Type")).collect()}
    assert got == {kind: block.removeprefix("HTTP/1.1 200 OK\r\n\r\n") for kind, _, block in blocks}


def test_archives_may_be_split_otherwise_while_they_are_read(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(i, "u", f"{i} " * 50) for i in range(40)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "out"), compression="none")
    follow = warc.reachable

    def split_smaller(links):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        return follow(links)

    monkeypatch.setattr(warc, "reachable", split_smaller)
    try:
        assert warc.read_archives(spark, str(tmp_path / "out")).count() == 40
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_language_sample_takes_equal_shares_of_bytes(spark):
    # Made up: a script of two bytes a character, one mark for each document.
    docs = spark.createDataFrame([(i, chr(0x430 + i) * 500, "ru") for i in range(20)] + [(99, None, "ru")],
                                 "doc_id long, text string, lang string")
    found = langid.learn_dictionaries(docs, sample_docs=21, size=2100)["ru"]
    assert len(found) <= 2100
    shares = found.split(b"\n")
    assert len(shares) == 20 and {len(s) for s in shares} == {99}


def test_licence_training_takes_bounded_lines(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(licenses, "train", seen.extend)
    text = "\n".join([f"line {i}" for i in range(300)] * 2 + ["All rights reserved."])
    docs = spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string")
    licenses.learn(docs, sample_lines=50)
    assert 40 < len(seen) <= 50 and len(set(seen)) == len(seen) and "All rights reserved." not in seen
    licenses.learn(docs.where("doc_id = 3"), sample_lines=50)
