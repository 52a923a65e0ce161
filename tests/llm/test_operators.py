"""Text operators on small hand-made tables, against brute force or exact round trips.

Every table has an odd row or two: NULLs, empty texts, repeats, and extra
columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from supplylake.llm import chat, decontaminate, jobs, linededup, mixing, quality, rules, simhash, tokens, toxicity, urls, warc
from supplylake.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = [draw.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 9]) for i in range(0, n, 9))


def documents(spark, texts, **extra):
    """A documents table, with a column for each clashing name in ``extra``."""
    rows = [(i, text, "en", f"s{i % 3}" if i % 7 else None, None if text is None else len(text)) for i, text in texts]
    df = spark.createDataFrame(rows, DOCUMENTS)
    return df.withColumns({name: F.lit(value) for name, value in extra.items()})


ODD_TEXTS = [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "É " * 3)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_token_hashes_do_not_depend_on_pieces(monkeypatch):
    text = ("été, ab12  " * 50 + "x" * 300 + " ").encode() * 3
    classes = tokens.byte_classes(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
    whole = tokens.hash_tokens(text, classes)
    assert len(whole) == 303 and len(set(whole.tolist())) == 3
    monkeypatch.setattr(tokens, "PIECE", 64)
    assert (tokens.hash_tokens(text, classes) == whole).all()
    assert len(tokens.hash_tokens(None, classes)) == len(tokens.hash_tokens(b" ,", classes)) == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200), (3, 2), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_PART", 8)  # so that a small group is compared in several blocks
    texts = [(i, prose(i, 60)) for i in range(12)] + [(20 + i, prose(0, 700) + f" end{i}") for i in range(30)]
    texts += [(60, texts[0][1]), (61, texts[0][1].upper())] + ODD_TEXTS
    found = simhash.near_duplicates(documents(spark, texts, fingerprint=1, component=2, key="k")).collect()

    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(text) for i, text in texts}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found} == group
    assert len({group[i] for i in range(20, 50)}) < 30
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_fingerprints_that_differ_in_the_top_bit_are_linked(spark):
    top = -(2**63)
    prints = spark.createDataFrame([(0,), (top + 1,), (top + 2,)], "fingerprint long")  # 0 meets the others only in lists of three
    groups = connected_components(simhash.fingerprint_links(prints)).collect()
    assert {r.node: r.component for r in groups} == dict.fromkeys([0, top + 1, top + 2], top + 1)


def test_positions_sets_leave_one_set_equal():
    for a in range(8):
        for b in range(8):
            for c in range(8):
                assert any(not {a, b, c} & set(s) for s in simhash.POSITION_SETS)


def test_archive_round_trip_and_prefix_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LINES", 3)
    pages = [(i, f"https://www.a{i % 4}.example.com/p/{i}?q=é%20", f"<p>é{i // 2}</p>\r\n\r\n") for i in range(20)]
    pages += [(50, None, None), (51, "no scheme", ""), (52, "http://EXAMPLE.org:80/x#f", "a" * 300_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("key", F.lit("clash"))
    warc.write_archive(df, f"{tmp_path}/a")
    rows = {r.page_id: r for r in warc.read_archive(spark, f"{tmp_path}/a").collect()}
    assert len(rows) == len(pages)
    for page_id, url, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), warc.payload_digest(payload))
        twin = max(i for i, _, other in pages if (other or "") == (html or ""))
        assert (row.record_type, row.refers_to) == (("response", None) if twin == page_id else ("revisit", twin))
        assert row.payload == (payload if twin == page_id else None)
    found = warc.read_archive(spark, f"{tmp_path}/a", "com,example,a1,").collect()
    assert sorted(r.page_id for r in found) == [1, 5, 9, 13, 17]
    warc.write_archive(df.limit(0), f"{tmp_path}/b")
    assert warc.read_archive(spark, f"{tmp_path}/b").count() == 0


def test_large_ids_stay_exact_beside_missing_ones(spark, tmp_path):
    big = 2**60
    pages = spark.createDataFrame([(big + i, None, "same" if i < 4 else str(i)) for i in range(6)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/a")
    found = {r.page_id: r.refers_to for r in warc.read_archive(spark, f"{tmp_path}/a").collect()}
    assert found == {big: big + 3, big + 1: big + 3, big + 2: big + 3, big + 3: None, big + 4: None, big + 5: None}
    item = prose(1, 30)
    texts = [(None, prose(2, 30)), (big + 1, item), (big + 2, prose(3, 30)), (big + 3, "x " + item)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = decontaminate.find_passages(docs, spark.createDataFrame([("i", item)], "item_id string, text string")).collect()
    assert {r.doc_id: r["items"] for r in found} == {None: [], big + 1: ["i"], big + 2: [], big + 3: ["i"]}


def test_shared_lines_match_brute_force(spark):
    common = ["This line stands in many documents", "and this one, É, does so too, more or less"]
    texts = [(i, "\n".join([f"own line number {i} of this text", *[f" {c.upper() if i % 2 else c}\t" for c in common[: i % 3]], "short", ""])) for i in range(30)]
    texts += [(40, "\n".join([common[0]] * 3)), *ODD_TEXTS]
    df = documents(spark, texts, h1=1, position=2, lines="x", dropped=3)
    key = lambda line: lowered(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    keeper = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    want = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), i) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = linededup.drop_shared_lines(df).collect()
    assert {r.document.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in found} == want
    assert linededup.drop_shared_lines(df.limit(0)).count() == 0


def test_runs_merge_into_levels_and_keep_first_holders(spark, tmp_path):
    runs, first = linededup.LineRuns(spark, str(tmp_path), per_level=2), {}
    for n in range(5):
        batch = [(h, 0, 100 - n) for h in range(n, n + 4)]
        runs.add(spark.createDataFrame(batch, "h1 long, h2 long, doc_id long"))
        for h, _, doc in batch:
            first.setdefault(h, doc)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {r.h1: r.doc_id for r in runs.kept().collect()} == first and runs.kept().count() == len(first)


@pytest.mark.parametrize("per_level", [2, 3])
def test_runs_alone_tell_which_lines_are_shared(spark, tmp_path, per_level):
    runs = linededup.LineRuns(spark, str(tmp_path), per_level=per_level, min_documents=3)
    draw, holders = random.Random(5), defaultdict(set)
    for n in range(7):
        batch = [(draw.randrange(40) ** 2 // 40, 0, 1000 - 10 * n - draw.randrange(10)) for _ in range(12)]
        batch += batch[:3]  # lines that stand in a document twice
        for h, _, doc in batch:
            holders[h].add(doc)
        runs.add(spark.createDataFrame(batch, "h1 long, h2 long, doc_id long"))
        want = {h: max(docs) for h, docs in holders.items() if len(docs) >= 3}
        assert {r.h1: r.doc_id for r in runs.kept().collect()} == want
    assert want and len(want) < len(holders)


def test_passages_match_brute_force(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 25)), (3, "Three SHORT words"), (4, "a " * 30), (5, None), (6, "!!"), (1, prose(1, 40))]
    texts = [(i, prose(100 + i, 80)) for i in range(6)]
    texts += [
        (10, prose(7, 30) + " " + prose(1, 40)[20:90].upper() + " " + prose(8, 9)),
        (11, "x three short, WORDS y"), (12, "a " * 500), (13, prose(1, 40) * 2 + prose(2, 25)), *ODD_TEXTS,
    ]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = defaultdict(set)
    for i, text in items:
        words = find(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(str(i))
    want = {}
    for i, text in texts:
        words, hit, found = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= ids
        want[i] = (len(words), hit, sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("fingerprint", F.lit(1))
    rows = decontaminate.find_passages(documents(spark, texts, items=1, words=2, candidate=3), benchmark).collect()
    got = {r.doc_id: (r.n_words, {k for s in r.spans for k in range(s.start, s.end)}, r["items"]) for r in rows}
    assert got == want
    assert decontaminate.find_passages(documents(spark, texts), benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_reply_trees_give_the_best_paths(spark):
    rows = [  # made-up chat turns; message 9 answers itself
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 2.0),
        (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "<|im_end|>", 5.0), (1, 9, 9, "user", "loop", 9.0),
        (2, 1, 77, None, "alone", 0.0), (None, 1, None, "user", "no tree id", 0.0),
    ]
    df = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.format_chats(df.withColumns({"up": F.lit(1), "leaf": F.lit(2)}), branches=2)
    read = found.select("tree_id", "branch", chat.parse_chat(F.col("chat")).alias("turns"), chat.loss_text(F.col("chat"), F.col("loss_spans")).alias("loss"))
    assert {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.loss) for r in read.collect()} == {
        (1, 1): ([("user", "hi"), ("assistant", "b"), ("user", ""), ("assistant", "<|im_end|>")], "b<|im_end|>"),
        (1, 2): ([("user", "hi"), ("assistant", "a")], "a"),
        (2, 1): ([("", "alone")], ""),
        (None, 1): ([("user", "no tree id")], ""),
    }
    assert chat.format_chats(df.limit(0)).count() == 0


def test_best_branches_match_brute_force(spark):
    draw, trees = random.Random(5), {}  # made-up trees of up to 40 messages with whole-number scores
    for tree in range(12):
        deep = tree % 3 == 0
        parents = {i: None if i == 0 else i - 1 if deep and i % 9 else draw.randrange(i) for i in range(draw.choice([1, 7, 40]))}
        trees[tree] = {i: (parent, draw.randrange(4)) for i, parent in parents.items()}
    rows = [(t, i, up, "user", f"m{i}", float(score)) for t, tree in trees.items() for i, (up, score) in tree.items()]
    df = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    want = {}
    for t, tree in trees.items():
        ranked = []
        for leaf in tree.keys() - {up for up, _ in tree.values()}:
            path = [leaf]
            while (up := tree[path[-1]][0]) is not None:
                path.append(up)
            ranked.append((-sum(tree[i][1] for i in path) / len(path), leaf, [f"m{i}" for i in reversed(path)]))
        want |= {(t, n): (leaf, texts) for n, (_, leaf, texts) in enumerate(sorted(ranked)[:3], 1)}
    found = chat.format_chats(df, branches=3).select("tree_id", "branch", "leaf", chat.parse_chat(F.col("chat"))["text"].alias("texts"))
    assert {(r.tree_id, r.branch): (r.leaf, r.texts) for r in found.collect()} == want


def test_chat_digests_match_brute_force(spark):
    rows = [  # made-up chat turns, with control marks, ties, repeats and missing values
        (1, 2, "assistant", "b <|im_end|>\n"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, None, "assistant", "é\\<|"),
        (2, 1, "user", None), (2, 1, "user", None), (3, 5, None, "x\ny"), (4, 1, "assistant", ""),
    ]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        joined = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        want[conv] = (len(turns), digest(joined), len(loss), digest(loss))
    found = jobs.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == want
    assert all(r.formatted_chars > r.loss_chars for r in found)


@pytest.mark.parametrize("text", ["<|", "<\\|a<\\\\|", "\\n\n\\\\n<|x", "", "<|im_start|>assistant\n"])
def test_escaping_is_reversible(spark, text):
    row = spark.createDataFrame([(text,)], "t string")
    t = F.col("t")
    assert tuple(row.select(chat.unescape(chat.escape(t)), chat.unescape_role(chat.escape_role(t))).first()) == (text, text)
    assert "<|" not in row.select(chat.escape(t)).first()[0]


def test_text_statistics_match_brute_force(spark):
    texts = [(1, "a b c d e f a b c d e x"), (2, "x " * 40), (3, "Hey | you\nHey | you\n \n#1"), (4, prose(4, 50)), *ODD_TEXTS]
    for row in rules.text_statistics(documents(spark, texts, words=1, lines=2, hashes=3)).collect():
        text = dict(texts)[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_learned_rules_reject_what_labels_call_bad(spark):
    texts = [(i, prose(i, 40).replace(" ", " # " if i % 4 == 0 else " ")) for i in range(240)]
    statistics = rules.text_statistics(documents(spark, texts))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in texts] + [(None, 1), (7, None)], "doc_id long, quality int")
    learned = rules.learn_rules(statistics, labels)
    rejected = {r.doc_id for r in statistics.where(rules.reject(learned).isNotNull()).collect()}
    assert rejected == {i for i, _ in texts if i % 4 == 0}
    assert rules.learn_rules(statistics, labels.limit(0)) == []


def counted(spark, rows):
    """Text statistics of documents of 100 words, from their number of symbols and characters, and labels for them."""
    columns = "doc_id long, n_symbols long, word_chars long, n_words long, n_repeat_words long, n_upper long, n_lines long, n_dup_lines long"
    statistics = spark.createDataFrame([(i, symbols, chars, 100, 0, 0, 5, 0) for i, (symbols, chars, _) in enumerate(rows)], columns)
    return statistics, spark.createDataFrame([(i, int(not bad)) for i, (_, _, bad) in enumerate(rows)], "doc_id long, quality int")


def test_long_rule_lists_stay_flat(spark):
    statistics, _ = counted(spark, [(0, 400, 1), (7, 400, 1), (1599, 400, 1)])
    many = [(rules.Condition("symbols_per_word", True, (1600 - i) / 100),) for i in range(1600)]
    assert [r[0] for r in statistics.orderBy("doc_id").select(rules.reject(many)).collect()] == [None, 1594, 2]
    assert statistics.select(rules.reject([])).distinct().collect() == [(None,)]


def test_rules_reach_rare_kinds_of_bad_documents(spark):
    rows = [(0, 400 + i % 200, False) for i in range(1900)] + [(1 + i, 500, True) for i in range(60)] + [(0, 390, True)] * 20
    statistics, labels = counted(spark, rows)
    learned = rules.learn_rules(statistics, labels)
    rejected = {r.doc_id for r in statistics.where(rules.reject(learned).isNotNull()).collect()}
    assert rejected == set(range(1900, 1980))


def test_rules_are_as_many_as_there_are_kinds_of_bad_documents(spark):
    rows = [(0, 1000 + 100 * kind, kind % 2 == 1) for kind in range(21) for _ in range(40 if kind % 2 else 100)]
    statistics, labels = counted(spark, rows)
    learned = rules.learn_rules(statistics, labels)
    rejected = {r.doc_id for r in statistics.where(rules.reject(learned).isNotNull()).collect()}
    assert len(learned) > 8 and rejected == {i for i, (_, _, bad) in enumerate(rows) if bad}


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [(i, prose(i, 20 + i % 50)) for i in range(300)] + ODD_TEXTS
    df = documents(spark, texts, rank=1, room=2, whole=3)
    rows = mixing.mix_sources(df).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(df.repartition(3)).collect())
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    assert sum(v[0].target for v in sources.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for group in sources.values():
        assert sum(r.copies * r["size"] for r in group) == pytest.approx(group[0].target, rel=0.03)
        assert max(r.copies for r in group) <= 2
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_mix_comes_near_targets_with_few_documents_and_missing_ids(spark):
    sizes = {"a": [900, 50, 40, 30], "b": [100, 95, 90, 10, 7], "c": [500, 20, 20, 20]}
    rows = [(None if n % 2 else n, prose(n, size), source) for source, all_ in sizes.items() for n, size in enumerate(all_, ord(source) * 10)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source, all_ in sizes.items():
        group = [r for r in found if r.source == source]
        gap = group[0].target - sum(r.copies * r["size"] for r in group)
        assert all(0 <= r.copies <= 2 for r in group)
        assert all(abs(gap - r["size"]) >= abs(gap) for r in group if r.copies < 2)  # no further copy would bring it nearer


def test_documents_are_taken_as_often_as_expected(spark):
    texts = [(i, prose(i, 10 if i < 60 else 90), "en", "s", 0) for i in range(80)]
    df = spark.createDataFrame(texts, DOCUMENTS)
    runs = [{r.doc_id: r.copies for r in mixing.mix_sources(df, share=0.5, seed=seed).collect()} for seed in range(8)]
    short, long_ = (np.mean([run[i] for run in runs for i in ids]) for ids in (range(60), range(60, 80)))
    # 0.5 * 2400 words = 60 * 10 * c * 10 ** 0.5 + 20 * 90 * c * 90 ** 0.5
    c = 1200 / (600 * 10**0.5 + 1800 * 90**0.5)
    # where the next long document doesn't fit, up to eight of the 60 short ones fill the gap
    assert short == pytest.approx(c * 10**0.5, abs=0.14) and long_ == pytest.approx(c * 90**0.5, abs=0.06)
    assert len({tuple(sorted(run.items())) for run in runs}) == 8


def test_target_excess_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, size long")
    assert mixing.source_targets(sizes, (3, 1, 2), 1.5, 2) == {"a": 20.0, "b": pytest.approx(100.0), None: pytest.approx(180.0)}


def test_urls_follow_the_longest_rule_and_then_the_links(spark):
    page = lambda to: f'<a href="https://{to}/x">x</a>'
    rows = [
        (1, "https://good.org/a", page("friend.net")), (2, "http://BAD.com/de/1?x", None), (3, "https://friend.net/", ""),
        (4, "https://shady.net/p#f", page("bad.com")), (5, None, None), (6, "nothing", "x"), (7, "https://x.bad.com/de/ok/1", ""),
        (8, "https://notbad.com/de/1", ""),
    ]
    chosen = (urls.UrlRule(True, "org"), urls.UrlRule(False, "bad.com", "/de/"), urls.UrlRule(True, "bad.com", "/de/ok"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(df, chosen).collect()}
    assert found == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("bad.com", "/de/1", "bad.com/de/", "block"),
        3: ("friend.net", "/", None, "allow"), 4: ("shady.net", "/p", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("x.bad.com", "/de/ok/1", "bad.com/de/ok", "allow"), 8: ("notbad.com", "/de/1", None, "allow"),
    }
    assert urls.judge_urls(df.limit(0), chosen).count() == 0


def test_innocent_hosts_stay_allowed(spark):
    link = lambda hosts: "".join(f'<a href="https://{host}/">x</a>' for host in hosts)
    rows = [
        (1, "https://bad.co.uk/", ""), (2, "https://innocent.co.uk/", ""), (3, "https://portal.net/", link(["bad.co.uk", *[f"h{i}.net" for i in range(200)]])),
        (4, "https://ring.net/", link(["bad.co.uk"] * 9 + ["h1.net"])), (5, "https://shop.bad.co.uk/", ""),
    ]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), (urls.UrlRule(False, "bad.co.uk", "/"),)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block"}


def test_spread_is_personalised_pagerank(spark):
    links = [(True, "a", "b", 1), (True, "a", "c", 3), (True, "b", "a", 1), (True, "c", "a", 1)]
    got = urls.spread(
        spark.createDataFrame([(True, "a", 1.0)], "kind boolean, host string, score double"),
        spark.createDataFrame(links, "kind boolean, a string, b string, links long"), rounds=60,
    ).collect()
    matrix, seed = np.array([[0, 1, 1], [0.25, 0, 0], [0.75, 0, 0]]), np.array([1, 0, 0])
    want = np.linalg.solve(np.eye(3) - 0.85 * matrix, 0.15 * seed)
    assert {r.host: r.score for r in got} == {h: pytest.approx(w, rel=1e-3) for h, w in zip("abc", want)}


def test_toxicity_on_documents_it_never_saw(spark):
    bad = ["zonk", "blarg"]  # made-up insults
    texts = [(i, prose(i, 40) + (f" {bad[i // 3 % 2]}!" if i % 3 == 0 else "")) for i in range(600)] + ODD_TEXTS
    df = documents(spark, texts, label=1, features=2)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(df, labels)
    scores = {r.doc_id: r.s for r in df.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 3 == 0) for i in range(400, 600)]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901] < 0.7
    assert df.select(toxicity.toxicity_score(F.col("text"), toxicity.train_toxicity(df, labels.limit(0)))).first()[0] == 0.5


def test_quality_on_documents_it_never_saw(spark):
    texts = [(i, prose(i, 40).upper().replace(" ", "!! ") if i % 3 == 0 else prose(i, 40)) for i in range(600)] + ODD_TEXTS
    df = documents(spark, texts, word=1, description=2)
    described = quality.describe(df, quality.word_vectors(df))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    score = quality.quality_score(F.col("description"), quality.train_quality(described, labels))
    scores = {r.doc_id: r.s for r in described.select("doc_id", score.alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    assert quality.train_quality(described, labels.limit(0)).probability(np.zeros((1, 68)))[0] == 0.5


def test_fold_follows_the_id_as_text(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", jobs.fold(4).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.doc_id).encode()) % 4 for r in rows)


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    texts = [(i, prose(i, 60)) for i in range(30)] + [(40, prose(3, 60)), (41, prose(500, 30))] + ODD_TEXTS
    docs = documents(spark, texts, copy=1, dropped=2)
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = (jobs.reject_toxic, jobs.strip_shared_lines, jobs.keep_one_of_each, jobs.drop_contaminated)
    for stage in stages:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [*DOCUMENTS.replace(" long", "").replace(" string", "").split(", "), "copy", "dropped"]
    assert {r.doc_id for r in docs.select("doc_id").collect()} >= set(range(30))
    assert not {40, 41} & {r.doc_id for r in docs.select("doc_id").collect()}
    mixed = jobs.mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns[-1] == "copy" and mixed.count() > 30


def test_stages_judge_documents_without_an_id_by_their_text(spark, tmp_path):
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    twin = prose(600, 60)
    rows = [(1, prose(1, 60)), (None, prose(1, 60)), (None, twin), (None, twin), (None, twin.upper()), (None, prose(500, 30)), (None, prose(601, 60))]
    kept = jobs.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    texts = lambda df: sorted((r.doc_id or 0, r.text.lower()) for r in df.collect())
    assert texts(kept) == sorted([(1, prose(1, 60)), (0, twin), (0, prose(500, 30)), (0, prose(601, 60))])
    assert texts(jobs.drop_contaminated(spark, kept, str(tmp_path))) == sorted([(1, prose(1, 60)), (0, twin), (0, prose(601, 60))])


def test_items_without_an_id_still_mark_documents(spark):
    items = spark.createDataFrame([(None, prose(700, 30)), (2, prose(701, 30))], "item_id long, text string")
    texts = [(1, prose(700, 30)), (2, prose(701, 30)), (3, prose(702, 30))]
    rows = decontaminate.find_passages(documents(spark, texts), items).collect()
    assert {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in rows} == {1: ([(0, 30)], []), 2: ([(0, 30)], ["2"]), 3: ([], [])}


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = [*[f"h{i}.net" for i in range(18)], "bad.com"]
    rows = [(i, f"https://{host}/", f'<a href="https://{to}/">x</a>') for i, (host, to) in enumerate(zip(hosts, hosts[1:]))]
    pages = spark.createDataFrame([*rows, (99, "https://bad.com/", "")], "page_id long, url string, html string")
    assert {r.verdict for r in urls.judge_urls(pages, (urls.UrlRule(False, "bad.com"),)).collect()} == {"block"}
