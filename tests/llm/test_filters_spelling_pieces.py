"""Filter interactions, spelling variants and piece ids against plain versions of their rules."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from airgrid.llm import filters, pieces, spelling

LABELS = "doc_id long, quality int, toxic int, lang string"
ODD_TEXTS = [None, "", " \n\t", "one", "é " * 250 + "#", "A" * 50, "word " * 300, "\x0b a\x1fb \x0c", "x" * 3000 + " y" * 300,
             " ".join(f"w{i}" for i in range(500)), "日本 語 🙂" * 100]


def test_transducer_counts(monkeypatch):
    for block in (7, 1 << 20):
        monkeypatch.setattr(filters, "BLOCK", block)
        for text in [t or "" for t in ODD_TEXTS]:
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            assert filters.transduce(text.encode()) == (
                len(words), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)), len(set(words)))


def test_filter_audit(spark, docs_of):
    texts = [*ODD_TEXTS, "word " * 300, "one", None, "one"]
    ids = [*range(10, 10 + len(texts) - 1), 13]  # the last row repeats a doc_id with its text
    docs = docs_of(zip(ids, texts)).selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, concat('s', doc_id % 3)) source", "1 part")
    labels = [(i, i % 2, int(i % 5 == 0), "x") for i in range(5, 22)]
    failed = {}
    for k, (i, text) in enumerate(zip(ids, texts)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(j < i and (t or "") == text for j, t in zip(ids, texts))}
        failed[k] = {name for name, bad in fails.items() if bad}
    want = {}
    parts = {k: "" if i % 3 == 0 else f"s{i % 3}" for k, i in enumerate(ids)}
    marks = {i: (q, t) for i, q, t, _ in labels}
    for part in set(parts.values()):
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = [k for k in parts if parts[k] == part]
            rows = []
            for name in order:
                gone = [k for k in left if name in failed[k]]
                every = [k for k in parts if parts[k] == part and name in failed[k]]
                left = [k for k in left if k not in gone]
                shapley[name] += len(gone)
                rows.append((len(left), len(gone), len(every) - len(gone), sum(failed[k] == {name} for k in every),
                             *(sum(marks.get(ids[k], (0, 0))[m] for k in gone) for m in (0, 1))))
            want |= {(part, "".join(order), s): row for s, row in enumerate(rows, 1)}
        for (p, order, step), row in want.items():
            if p == part:
                want[p, order, step] = (*row, shapley[order[step - 1]])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filters.audit(docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert got == want
    assert filters.audit(docs.limit(0), spark.createDataFrame(labels, LABELS)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("frequent", [2, 100])
def test_spelling_variants(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT_WORDS", frequent)
    rng = random.Random(7)
    counts = {"a" * 7: 3, "a" * 8: 40, "a" * 9: 500, "ab" * 4: 5, "ab" * 4 + "a": 50, "ébcdefgà": 2, "ebcdefgà": 20, "zzzzzzz": 2}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(7, 11)))
        counts[word] = rng.choice([300, 4000])
        for _ in range(6):
            i = rng.randrange(len(word))
            edited = word[:i] + rng.choice(["", "a", "é", word[i] + "b"]) + word[i + 1:]
            if len(edited) >= 7:
                counts.setdefault(edited, rng.choice([2, 30, 300]))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    assert got == plain_groups(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_word_counts(docs_of):
    texts = [None, "", "Straßenbahn STRAßENBAHN, ÉTÉétéÉTÉ x×÷éééé7abcdefg", *["The wonderful Wonderful machines-machines"] * 90]
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs_of(enumerate(texts))).collect()}
    assert got == {w: n for w, n in want.items() if n > 1 and len(w) >= 7}


def test_piece_ids_equal_the_library(docs_of):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = pieces.model_path()
    model = pieces.encoder(path).model
    rng = random.Random(5)
    known = list(pieces.encoder(path).ids)
    texts = [*ODD_TEXTS, "<s> <0x0A>▁▁ x\x00", " " * 999 + "a ", "".join(rng.choices("aeinrst", k=20000)), "ab" * 5000]
    texts += ["".join(rng.choices(known, k=8)) for _ in range(300)] + ["".join(rng.choices("aab \n▁é日🙂in", k=30)) for _ in range(300)]
    rows = pieces.decode(pieces.encode(docs_of([*enumerate(texts), (3, texts[3])]), path), path).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        ids = model.encode(texts[r["doc_id"]] or "")
        assert (r["ids"], r["decoded"]) == (ids, model.decode(ids))


def test_piece_report(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([(1, "a b", 5), (2, None, 6)], "doc_id long, text string, ids int").write.parquet(str(tmp_path / "documents.parquet"))
    ids = pieces.encoder(pieces.model_path()).model.encode("a b")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, pieces.piece_report(spark, str(tmp_path)).collect())) == [
        (1, len(ids), sha(",".join(map(str, ids))), sha("a b")), (2, 0, sha(""), sha(""))]
