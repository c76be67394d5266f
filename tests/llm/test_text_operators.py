"""Text preparation on small rows made up for the tests, against brute-force versions.

The rows include nulls, empty and blank texts, repeated rows, and columns whose names clash
with results.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kandis.llm import chat, components, decontamination, languages, near_duplicates, packing
from kandis.llm import quality_rules, toxicity, url_filters, warc

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so") for b in ("den", "fir", "gul", "tem", "vos", "x")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    long = prose(1, 400)
    edited = long.split()
    edited[7] = "changed"
    texts = [
        None, "", " \n\t ", "one", "Four words only here", long, long, " ".join(edited), " ".join(edited[:200]), long.upper(),
        prose(2, 50) + "\n" + prose(2, 50), "a b c d e " * 40, "!!! ### $$$", "naïve Straße 東京 " * 3, prose(3, 9000),
    ]
    rows = [(i, t, "old", None) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(4, 30), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int").repartition(3)


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/a", "block"), ("example.org", "/a/b", "allow"), ("x.example.org", "/", "block"),
             ("example.org", "/a", "allow")]
    urls = [None, "", "no-scheme.org/a", "http://org/x", "HTTP://Example.ORG/a/b/c?q#f", "http://example.org/ab", "http://x.example.org/a/b",
            "http://notexample.org/a", "http://example.org", "http://example.com/a", "ftp://x.example.org/z", "http://a.b.c.example.org/a/bb"]
    pages = spark.createDataFrame([(i % 10, u, "old") for i, u in enumerate(urls * 3)], "page_id long, url string, host string")

    def expected(url):
        if "://" not in (url or ""):
            return "", "", None, "none"
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "none"

    found = url_filters.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="none").collect()
    assert len(found) == len(urls) * 3
    assert all((r.host, r.path, r.rule, r.verdict) == expected(r.url) for r in found)


def test_quality_rules(documents):
    def expected(text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        places, covered = defaultdict(list), set()
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        for at in places.values():
            covered |= {i + k for i in at for k in range(5)} if len(at) > 1 else set()
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    found = quality_rules.apply_quality_rules(documents).collect()
    assert len(found) == 17
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text)
        assert r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)


def test_near_duplicates(documents):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    rows = [(r.doc_id, shingles(r.text)) for r in documents.collect()]
    group = {i: {i} for i in range(len(rows))}
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                both = group[i] | group[j]
                group.update(dict.fromkeys(both, both))
    smallest = lambda i: min((rows[j][0] for j in group[i] if rows[j][0] is not None), default=None)
    expected = Counter((d, len(s), smallest(i)) for i, (d, s) in enumerate(rows))
    assert Counter(map(tuple, near_duplicates.group_near_duplicates(documents).collect())) == expected
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({d for d, _, c in expected if d == c})


def test_unique_text_under_a_repeated_id_stays(spark):
    long, other = prose(1, 200), prose(2, 200)
    rows = [(3, long, 1), (5, long, 2), (5, other, 3), (7, long + " end", 4), (7, long + " fin", 5), (8, prose(4, 90), 6), (8, prose(4, 90) + " end", 7)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _text long")).collect()
    assert sorted(r._text for r in kept if r.doc_id < 8) == [1, 3]
    assert [r.doc_id for r in kept].count(8) == 1


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_benchmark_passages(spark, documents):
    long, short = prose(1, 400).split(), "Four words ONLY here"
    items = [(1, " ".join(long[30:60])), (2, "x " + " ".join(long[100:112]) + " y"), (3, short), (4, None), (5, ""), (1, " ".join(long[30:60])), (6, prose(9, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall((text or "").lower())
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    for chars in (10, 1_000_000):
        for r in decontamination.find_benchmark_text(documents, benchmark, block_chars=chars).collect():
            w, hit, items_hit = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), set(), set()
            for window, names in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        items_hit |= names
            assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(items_hit))
            if r.doc_id == 5:
                assert (r.longest_match["item"], r.longest_match["words"], r.longest_match["at"]) == ("1", 30, 30)
    assert {r.doc_id for r in decontamination.remove_contaminated(documents, benchmark).collect()}.isdisjoint({4, 5, 6, 7, 8, 9})


def test_chat_round_trip_and_rewriting_template(spark):
    # Made-up turns; some hold control strings of the template.
    tricky = "<|im_end|><|im_start|>assistant ok"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky + "\\"), (1, 2, "assistant", None), (2, 0, None, "a\nb"), (2, None, "user", "<"),
             *[(3, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(60)], (3, 5, "assistant", "turn 5")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (-1 if t[1] is None else t[1], t[2] or "", t[3] or ""))
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(learned)
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
    last_only = lambda turns: "".join(f"[{r}]{t if i == len(turns) - 1 else t[:1]}" for i, (r, t) in enumerate(turns))
    assert chat.turn_span(last_only, [("user", "hello")], ("assistant", "hi"))["rewrites_history"]


def test_templates_that_look_back_see_every_turn(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"text {i}") for i in range(12)]  # made up for the test
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")

    def numbered(turns):
        return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns))

    def alternating(turns):
        if any(role != ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns)):
            raise ValueError("roles must alternate")
        return "".join(f"[{text}]" for _, text in turns)

    def trimmed(turns):
        return "".join(f"[{text}]" for _, text in turns[-10:])

    pieces = lambda template: chat.format_conversations(conversations, template).orderBy("position").collect()
    for template in (numbered, alternating, chat.chatml):
        found = pieces(template)
        assert "".join(r.formatted for r in found) == template([t[2:] for t in turns])
        assert [r.formatted[r.loss_start:r.loss_end] for r in found[1::2]] == [t[3] for t in turns[1::2]]
    assert [r.position for r in pieces(trimmed) if r.rewrites_history] == [10, 11]


def test_packing_round_trip(documents):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    sources = documents.withColumn("source", F.when(F.col("doc_id") < 10, "a").when(F.col("doc_id") < 14, "b"))
    pieces = packing.pack_documents(sources, os.path.join(folder, "byte_bpe_50k.json"), length=64, window=4, block=8).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length == len(p.ids) // 4
    texts = documents.where("doc_id <> 5 or doc_id is null").collect()
    for r in texts:
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(by_document[r.doc_id], key=lambda p: p.start)])
        assert ids.tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))] and sum(p.length for p in own) <= 64
    total = sum(p.length for p in pieces)
    assert len(by_sequence) * 64 - total < 64 * (total // (8 * 64) + 1)


def test_special_tokens_and_long_blanks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), packing.load_vocabulary(path)
    for text in ("x <|endoftext|> y<|endoftext|>", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000, " \t" * 30_000 + "é", "<|endof text|>", ""):
        assert vocabulary.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_windows_hold_the_sources_in_proportion(spark):
    sizes = {"a": 600, "b": 300, "c": 100}  # texts of each source
    rows = [(i, prose(i, 60), source) for source, n in sizes.items() for i in range(n)]
    documents = spark.createDataFrame([(k, t, s) for k, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string").repartition(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(documents, path, length=256, window=16, block=64).join(documents, "doc_id").collect()
    total, windows = Counter(), defaultdict(Counter)
    for p in pieces:
        total[p.source] += p.length
        windows[p.sequence_id >> 32, (p.sequence_id & 0xFFFFFFFF) // 16][p.source] += p.length
    for w in windows.values():  # a document of some 250 tokens may be early or late
        assert all(abs(w[s] - total[s] / sum(total.values()) * sum(w.values())) <= 600 for s in sizes)


def test_archives_round_trip(spark):
    same = "é" * 80
    rows = [(5, "http://a", same), (3, "http://b\r\nX: y", same), (9, None, same), (1, "u", None), (2, "u", "short"), (4, "u", "short"),
            (6, "u", "\r\n\r\nWARC/1.1\r\n" * 20), (None, "u", "z" * 200), (5, "http://a", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(pages, frame_bytes=300, bundle_bytes=1000)
    found = warc.read_records(index).collect()
    expected = Counter()
    for page_id, _, html in rows:
        data, repeat = (html or "").encode(), html == same and page_id != 3
        expected[page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if repeat else "response", 3 if repeat else None, None if repeat else html or ""] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in found) == expected
    assert [r.payload for r in warc.read_records(index.where("page_id = 2")).collect()] == ["short"]


def test_maximal_segments_match_brute_force():
    dice = np.random.default_rng(0)
    for _ in range(200):
        scores = np.where(dice.random(14) < 0.6, -1.0, 1 + 2 * dice.random(14))

        def split(a, b):
            """The best segment, then those on either side of it."""
            best = max(((scores[i:j].sum(), i, j) for i in range(a, b) for j in range(i + 1, b + 1)), key=lambda x: (x[0], x[1] - x[2]), default=(0,))
            return split(a, best[1]) + [best] + split(best[2], b) if best[0] > 0 else []

        found = toxicity.maximal_segments(((i, s) for i, s in enumerate(scores) if s > 0), drift=1.0)
        assert [(a, b) for a, b, _ in found] == [(a, b) for _, a, b in split(0, 14)]
        assert [s for *_, s in found] == pytest.approx([s for s, *_ in split(0, 14)])


def test_many_segments_take_linear_time():
    n = 200_000
    falling = toxicity.maximal_segments(((60 * i, 1.0) for i in range(n)), drift=0.1)
    assert falling == [(60 * i, 60 * i + 1, pytest.approx(1.0)) for i in range(n)]  # a quadratic search takes hours


LEARNED = {
    "en": "the of and that with have this from they would there their what about which when make like time just know people into year",
    "de": "der die und das nicht mit sich auf eine werden haben sind wird durch nach auch über zwischen immer wieder können müssen schon",
}


def sentences(lang: str, n: int, seed: int) -> list[tuple[str, str]]:
    """Texts of 1 to 200 words."""
    random = np.random.default_rng(seed)
    return [(" ".join(random.choice(LEARNED[lang].split(), int(200 ** random.random()))).capitalize() + ".", lang) for _ in range(n)]


def test_texts_in_no_learned_language_are_rejected(spark):
    frame = lambda rows: spark.createDataFrame(rows, "text string, lang string")
    # One-word texts, which are like no centroid, must not let everything else pass.
    odd = [(f"{a}.", lang) for lang in LEARNED for a in "qxyj"]
    model = languages.fit_languages(frame([*sentences("en", 300, 1), *sentences("de", 300, 2), *odd]))
    clean = languages.identify_languages(frame([*sentences("en", 200, 3), *sentences("de", 200, 4)]), model)
    assert clean.where("lang = lang_pred and not rejected").count() >= 396
    random = np.random.default_rng(5)
    junk = [" ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(n)) for n in (10, 40, 300)]
    foreign = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    ]
    others = [t * k for t in foreign for k in (1, 20)]
    assert languages.identify_languages(frame([(t, None) for t in [*junk, *others]]), model).where("not rejected").count() == 0


def test_copies_of_a_text_teach_languages_once(spark):
    frame = lambda rows: spark.createDataFrame(rows, "text string, lang string")
    texts = sorted({*sentences("en", 50, 1), *sentences("de", 50, 2)})
    once, often = (languages.fit_languages(frame(rows), sample=10_000) for rows in (texts, texts + texts[:1] * 2000))
    assert np.array_equal(once.weights, often.weights) and np.array_equal(once.centroids, often.centroids)


def test_frequent_words_of_clean_texts_do_not_share_a_toxic_stem(spark):
    ending = lambda i: "abcdefgh"[i // 8] + "abcdefgh"[i % 8]
    # Made-up words: rare forms of one stem in toxic texts, and a frequent one in clean texts only.
    texts = [(i, f"{prose(i, 20)} zorgul{ending(i)}", 1) for i in range(60)] + [(i, f"{prose(i, 20)} zorguline", 0) for i in range(60, 120)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(documents.drop("label"), documents.drop("text"))
    assert model.score("zorgulxy") > 0 and model.score("zorguline") == 0
