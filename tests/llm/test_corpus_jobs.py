"""Whole jobs over a tables folder, against plain versions that follow the same definitions.

The folders are the smallest test tables, and one of rows made up for the tests: nulls, empty,
blank and long texts, repeated rows, and columns in another order.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from kandis.llm import jobs, phrases

WORDS = ["red", "tea", "cup", "of", "the", "Old", "mill", "é", "x#y", "東京"]


def made_up_documents() -> list[tuple]:
    dice = np.random.default_rng(3)
    texts = [None, "", " \t\n", "Once. upon;a time", "of the of the of the of the of the", "the old mill " * 40, "É x\x00y ok, ok"]
    texts += [" ".join(dice.choice(WORDS, 60)) + dice.choice([".", ",", "\n", "\r", ""]) for _ in range(90)]
    texts.append(" ".join(dice.choice(WORDS, 30_000)))
    rows = [(i * 7 - 20, t, ("en", "de", None, "und")[i % 4] if i % 9 else "en", "web" if i % 5 else None, i if i % 6 else None) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (None, "no id here", "fr", None, None)]


@pytest.fixture(scope="module", params=["made up", "sf0.001"])
def folder(request, spark, tmp_path_factory):
    if request.param != "made up":
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    path = str(tmp_path_factory.mktemp("tables"))
    documents = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").collect()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_collocations(spark, folder, documents):
    counts, sizes = defaultdict(Counter), Counter()
    for r in documents:
        lang = r.lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(r.text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    expected = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        covered = {
            part for p, b in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
            if 100 * b >= 80 * f[part := p[i:i + n]]
        }
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        expected += [(lang, i, p.decode(), -a, l, r, sizes[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:2000], 1)]
    assert expected and sorted(map(tuple, jobs.collocations(spark, folder).collect())) == sorted(expected)


def test_shards_send_a_row_for_a_range_of_phrases_not_for_each():
    hashes, text = phrases._Hashes(6000), np.random.default_rng(1).integers(1, 30, 3000).astype(np.int32)
    text[-1] = 0
    ids = np.arange(1, 30)
    at, _ = phrases.phrase_intervals(text, 2)[1]
    known = np.sort(hashes.of(np.array([0, *ids])[text], at, 2))
    found = pa.table({"keys": [phrases._pack(np.diff(known, prepend=0))]})
    shard = pa.table({"lang": ["en"], "numbers": [phrases._pack(text)], "words": [[f"w{i}" for i in ids]], "ids": [ids]})
    sent = phrases._send_phrases(hashes, 2)((), shard, found)
    assert sent.num_rows == 1 and len(known) > 500
    summed = phrases._sum_phrases(8)((pa.scalar("en"), pa.scalar(0)), pa.concat_tables([sent, sent]))
    expected = Counter(f"w{a} w{b}" for a, b in zip(text[:-2], text[1:-1], strict=True))
    assert {r["phrase"]: r["a"] for r in summed.to_pylist()} == {p: 2 * n for p, n in expected.items() if 2 * n >= 8}


def test_manifest(spark, folder, documents):
    h = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: h(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, text)))

    def climb(leaves):
        """The top hash, and for each leaf its siblings to the left and right on every level."""
        nodes, paths, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
        while len(nodes) > 1:
            runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
            for run in runs:
                for i in run:
                    for x in under[i]:
                        paths[x].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
            nodes, under = [h(*nodes[r.start:r.stop]) for r in runs], [[x for i in r for x in under[i]] for r in runs]
        return nodes[0], paths

    by_lang = defaultdict(list)
    for r in documents:
        by_lang[r.lang].append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees[lang] = climb([leaf(r, r.text) for r in by_lang[lang]])
    root, upper = climb([trees[lang][0] for lang in langs])
    expected = Counter()
    for lang, above in zip(langs, upper, strict=True):
        for r, path in zip(by_lang[lang], trees[lang][1], strict=True):
            path = path + above
            tampered = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text is not None
            top = leaf(r, lower(r.text) if tampered else r.text)
            for left, right in path:
                top = h(left, top, right)
            expected[r.doc_id, leaf(r, r.text), trees[lang][0], root, h(*[a + b for a, b in path]), top, top == root] += 1
    assert Counter(map(tuple, jobs.document_manifest(spark, folder).collect())) == expected
    assert {verified for *_, verified in expected} == {True, False}


def test_pieces(spark, folder, documents):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    h = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for r in documents:
        ids = library.encode(r.text or "")
        expected[r.doc_id, len(ids), h(",".join(map(str, ids))), h(library.decode(ids))] += 1
    assert Counter(map(tuple, jobs.document_pieces(spark, folder).collect())) == expected
