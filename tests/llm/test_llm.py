"""Operators on small rows made up for the tests, against brute force, round trips or held-out rows."""

import gzip
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import (bpe, decontamination, licence_texts, licences, line_templates, linear, quality_rules, range_coder, simhash, source_mix,
                        token_counts, token_files, toxicity, warc)
from quarry.llm.bpe import IdEncoder, tokenizer_file

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [(None, "a few words", None, None, None), (1, None, "en", "b", 0), (2, "", "en", None, 0), (3, " \n\t ", None, "a", 4), (4, "x" * 30_000, "en", "a", 1),
       (5, "the same row twice", "en", "a", 5), (5, "the same row twice", "en", "a", 5), (6, "don't  stop <|endoftext|> été 日本語 🙂 1234!!", "en", "c", 9)]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def made_up_texts(seed, n):
    rng = random.Random(seed)
    parts = ["hello", " world", "  ", "\n", "\n\n ", "don't", "they've", "'re", "'", "l", "1234", "½²", "é", "日本語", "🙂", "<|endoftext|>", "<|endof", "!!", "...", "aaaaaaa", "\t", "\xa0", "\x1c", " ", ", ", "\0"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(n)]


def test_every_prefix_has_the_library_count(tokenizer):
    counter, encoder = token_counts.PrefixCounter(tokenizer_file("byte_bpe_50k.json")), IdEncoder(tokenizer_file("byte_bpe_50k.json"))
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for text in made_up_texts(1, 400):
        steps = counter.table(text)
        assert np.cumsum(steps).tolist() == [count(text[:i]) for i in range(1, len(text) + 1)]
        fit = token_counts.characters_within(steps, 3)
        assert fit == max(i for i in range(len(text) + 1) if count(text[:i]) <= 3)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_batches_ask_for_each_word_once(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "STRETCH", 2000)
    encoder, asked = IdEncoder(tokenizer_file("byte_bpe_50k.json")), []
    ask = encoder.ask
    encoder.ask = lambda word: asked.append(word) or ask(word)
    texts = [None, "", "one word, and one word more.\nAnd one word", *made_up_texts(2, 3000), None]
    for _ in range(2):
        ids = list(encoder.encode_all(pa.array(texts)))
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(asked) == len(set(asked)) and {" word", ",", "."} <= set(asked) and " word," not in asked
    monkeypatch.setattr(bpe, "WORDS", 5)  # a full store gives the same ids
    small = IdEncoder(tokenizer_file("byte_bpe_50k.json"))
    assert list(small.encode_all(pa.array(texts))) == ids and len(small.words) == len(small.ids) == 5
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_token_counts_of_odd_rows(odd, empty, tokenizer):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = token_counts.count_tokens(odd, path, 5).select("text", "tokens.n_tokens").collect()
    assert [n for _, n in rows] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t, _ in rows]
    assert token_counts.count_tokens(empty, path, 5).count() == 0
    tables = token_counts.prefix_tables(odd, path).select("text", "steps").collect()
    assert all(len(s) == 2 * len(t or "") for t, s in tables)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 5000])
def test_range_coder_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50_000, n), np.zeros(n), np.minimum(rng.geometric(0.2, n), 90)):
        ids = ids.astype("<u4")
        block = range_coder.encode_block(ids, 50_257)
        assert (range_coder.decode_block(block, 50_257) == ids).all()
    if n > 64:
        assert len(block) < 2 * n  # the last ids are easy to predict
        with pytest.raises(ValueError):
            range_coder.decode_block(block[:-1] + bytes([block[-1] ^ 1]), 50_257)


def test_token_files_keep_order_and_ids(spark, odd, empty, tokenizer):
    rows = token_files.token_file_digest(spark, odd).collect()
    wanted, start = [], 0
    for doc_id, text, *_ in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        wanted.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == wanted
    assert token_files.token_file_digest(spark, empty).count() == 0


def test_source_targets_and_copies(spark, odd, empty):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), "en", "abcd"[min(3, int(rng.expovariate(1)))], 0) for i in range(3000)]
    mixed = source_mix.document_copies(spark.createDataFrame(rows, DOCUMENTS)).collect()
    sizes = Counter()
    for r in mixed:
        sizes[r.key] += r.size
    weights = dict(zip(sorted(sizes), [3, 1, 2, 3]))
    full, left = set(), 1.5 * sum(sizes.values())
    while True:  # share again until no source is above twice its size
        level = (left - sum(2 * sizes[k] for k in full)) / sum(w for k, w in weights.items() if k not in full)
        over = {k for k in weights if k not in full and weights[k] * level > 2 * sizes[k]}
        if not over:
            break
        full |= over
    for key, size in sizes.items():
        own = [r for r in mixed if r.key == key]
        target = 2 * size if key in full else weights[key] * level
        assert {round(r.target, 6) for r in own} == {round(target, 6)} and {r.source_size for r in own} == {size}
        assert abs(sum(r.size * r.copies for r in own) - target) <= 130
        assert max(r.copies for r in own) <= 2
    again = source_mix.document_copies(spark.createDataFrame(rows[::-1], DOCUMENTS).repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}
    assert source_mix.document_copies(odd).count() == len(ODD) and source_mix.document_copies(empty).count() == 0
    assert source_mix.mix(odd).columns == odd.columns


def test_templates_find_changed_questions(spark, odd, empty):
    item = "So Anna has 5 apples and gives 2 apples to Bert before she buys 7 more from the shop."
    texts = ["Before it. " + item + " After it.", item.replace("Anna", "Karl").replace("5", "9").replace("Bert", "Emma"), "Nothing of the kind is in this text at all, which is long enough.", None]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(documents, benchmark).collect()} == {(0, 7), (1, 7)}
    assert {r.doc_id for r in decontamination.without_leaks(documents, benchmark).collect()} == {2, 3}
    # The same template, but what stands for 12 is once 3 and once 4.
    twice = "we take 12 steps to the left side and then 12 steps to the right"
    assert decontamination.leaks(spark.createDataFrame([(1, twice.replace("12", "3", 1).replace("12", "4"))], "doc_id bigint, text string"), spark.createDataFrame([(1, twice)], "item_id bigint, text string")).count() == 0
    assert decontamination.without_leaks(odd, benchmark).count() == len(ODD) and decontamination.leaks(empty, benchmark).count() == 0


def test_short_and_slotted_items_are_found(spark):
    items = ["What is the capital of France?", "Which River Flows Through The Old Town Of Bern And Where Does It End", "WHO WROTE THE FIRST BOOK ABOUT THE MOONS OF SATURN", "Add 3 4 5 6 7 8 9 10 11 12", "Who was king of all the old Franks?", "2 + 2"]
    documents = spark.createDataFrame([*((i, f"Some words, then {t} and more") for i, t in enumerate(items)), (6, "What is the capital of Spain? And what is 2 - 2")], "doc_id bigint, text string")
    found = decontamination.leaks(documents, spark.createDataFrame(list(enumerate([*items, ""])), "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(i, i, 1.0) for i in range(len(items))}


def test_short_items_with_other_numbers_are_found(spark):
    texts = ["So what is 12 plus 30 in total? Tell me", "what is 5 plus 7 in total?", "what is 12 minus 30 in total?", "Add 9 8 now"]
    benchmark = spark.createDataFrame([(1, "What is 5 plus 7 in total?"), (2, "Add 3 4 now"), (3, "what is 5 plus 5 in total")], "item_id bigint, text string")
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)}


def test_common_words_are_no_leak(spark):
    texts = [f"Letter {i} came from Paris this morning" for i in range(30)] + ["What is the capital of France?"] * 30
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "What is the capital of France?")], "item_id bigint, text string")
    kept = decontamination.without_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(30))  # copies of one text don't make its question common


def test_a_repeated_phrase_is_not_a_whole_item(spark):
    words = "the long road to the old mill runs along a quiet river under tall green trees".split()
    texts = [" and then again ".join([" ".join(words[:8])] * 6), " ".join(words[:8]) + " so " + " ".join(words[5:])]
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string"))
    assert [(r.doc_id, r.coverage) for r in found.collect()] == [(1, 5 / 9)]


def test_recurring_lines_go(spark, odd, empty):
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(6)) + f"\nPosted by user{i} at {i}:30 in {'xyz'[i % 3]}{i} forum today") for i in range(12)]
    cleaned = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), least=12).collect()
    assert {(r.doc_id, r.text, r.dropped_lines) for r in cleaned} == {(0, rows[0][1], 0), *((i, t.split("\n")[0], 1) for i, t in rows[1:])}
    assert line_templates.without_recurring_lines(odd).count() == len(ODD) and line_templates.without_recurring_lines(empty).count() == 0


def test_lines_that_only_begin_alike_stay(spark):
    rows = [(i, f"He said that {a} {b}") for i, (a, b) in enumerate((a, b) for a in ("cats", "dogs", "birds", "bees") for b in ("sleep", "eat", "run", "hide", "sing"))]
    assert line_templates.recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 0


def test_templates_among_ordinary_lines_go(spark):
    rng = random.Random(4)
    name = lambda: "".join(rng.choices("abcdefghij", k=7))
    kinds = {"a": lambda: f"See the full list of {name()} in our {name()} shop", "b": lambda: f"See the full story by {name()} at {rng.choice(['noon', 'night'])} today again", "own": lambda: "See the full " + " ".join(name() for _ in range(7))}
    rows = [(i, kinds[kind]()) for i, kind in enumerate(["a"] * 15 + ["b"] * 15 + ["own"] * 100)]
    cleaned = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in cleaned if r.dropped_lines} == set(range(30)) - {0, 15}


def test_a_list_in_one_document_stays(spark):
    steps = "\n".join(f"Step of the plan {x} which ends {y} well" for x in ("alpha", "beta", "gamma", "delta") for y in ("very", "quite", "rather", "mostly"))
    rows = [(1, steps), (1, steps), (2, "Step of the plan omega which ends badly here"), (3, "same line\n" * 30)]
    cleaned = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.text) for r in cleaned.collect()) == sorted(rows)


def test_copied_lines_stay_once_whatever_their_length(spark):
    """Lines of made-up words against plain counting; none of them share a template."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    lines = {" ".join(word() for _ in range(n)): copies for n in (1, 3, 12, 45, 50, 51, 90) for copies in (1, 2, 9, 10, 25)}
    held = {i: [] for i in range(40)}
    for line, copies in lines.items():
        for i in rng.sample(range(40), copies):
            held[i] += [line] * rng.randint(1, 2)
    rows = [(i, "\n".join(own), "kept", i, "x") for i, own in held.items()]
    cleaned = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string, dropped string, dropped_lines int, key string"))
    first = {line: min(i for i, own in held.items() if line in own) for line in lines}
    goes = lambda i, line: lines[line] >= (2 if line.count(" ") >= 50 else 10) and first[line] != i
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: "\n".join(x for x in own if not goes(i, x)) for i, own in held.items()}


def test_long_passages_stay_in_one_document(spark):
    rng = random.Random(6)
    passage = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))
    twice, often = passage(), passage()
    figures = [" ".join(str(rng.randint(0, 99)) for _ in range(60)) for _ in range(2)]
    rows = [(3, "one\n" + twice), (2, twice + "\ntwo"), *((i, often) for i in range(10, 25)), (30, figures[0]), (31, figures[1])]
    cleaned = {r.doc_id: r.text for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert cleaned == {3: "one", 2: twice + "\ntwo", 10: often, **{i: "" for i in range(11, 25)}, 30: figures[0], 31: figures[1]}


def test_licences_by_bigrams(spark, odd, empty):
    rows = [(1, "code\n  released under the MIT license\nmore"), (2, "Licensed under CC BY-NC 4.0."), (3, "nothing is licensed here"), (4, None)]
    found = {(r.doc_id, r.line, r.licence) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(1, 2, "MIT"), (2, 1, "CC-BY-NC-4.0")}
    assert licences.find_licences(odd).count() == 0 and licences.find_licences(empty).count() == 0


def test_licences_inside_longer_texts(spark):
    mit = licences.LICENCES["MIT"][1].split()
    wrapped = "\n".join(" * " + " ".join(mit[i : i + 9]) for i in range(0, len(mit), 9))
    rows = [(1, f"# a file\n\n{wrapped}\n" + "code = 1\n" * 500), (2, "All of the pictures on these pages were made by us and are released under the MIT License. so use them as you like")]
    found = {(r.doc_id, r.line, r.licence) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {(1, 3, "MIT"), (2, 1, "MIT")}


def test_common_licences_are_known(spark):
    files = Path(licences.__file__).parent / "licence_files"
    texts = {
        "MIT": "Licensed under the MIT License", "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n" + licence_texts.BSD_CONDITIONS.split("met: ")[1] + "\n" + licence_texts.BSD_NAMES + "\n" + licence_texts.BSD_DISCLAIMER,
        "GPL-3.0": "tool.py\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        "LGPL-2.1": (files / "LGPL-2.1.txt").read_text(), "Apache-2.0": "Our licence:\n" + (files / "Apache-2.0.txt").read_text(),
    }
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    best = {}
    for r in licences.find_licences(documents).collect():
        best.setdefault(r.doc_id, set()).add(r.licence)
    assert all(name in best[i] for i, name in enumerate(texts))
    assert best[0] == {"MIT"} and best[2] == {"GPL-3.0"}


def brute_groups(texts):
    values = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        values.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(values)))
    for _ in values:  # labels fall until nothing changes
        for i, a in enumerate(values):
            group[i] = min(group[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 2)
    return values, group


def test_near_duplicates_like_brute_force(spark, odd, empty, monkeypatch):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefgh", k=200)) for _ in range(8)]
    texts = [*base, *(b + " end" * k for b in base for k in (1, 2)), *base, "", None, "one"]
    values, group = brute_groups(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for paired in (32, 1):  # with pairs, then with neighbouring values only
        monkeypatch.setattr(simhash, "PAIRED", paired)
        rows = simhash.near_duplicates(documents).collect()
        assert {r.doc_id: (r.value % (1 << 64), r.component_id) for r in rows} == dict(enumerate(zip(values, group)))
    assert {r.doc_id for r in simhash.without_near_duplicates(documents).collect()} == set(group)
    assert simhash.without_near_duplicates(odd).columns == odd.columns
    assert simhash.near_duplicates(odd).count() == len(ODD) and simhash.near_duplicates(empty).count() == 0


def labelled(spark, bad, seed):
    """Made-up rows: every fifth one is bad."""
    rng = random.Random(seed)
    texts = []
    for i in range(400):
        words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(80)]
        texts.append((i, bad(words) if i % 5 == 0 else " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(texts, "doc_id bigint, text string, bad int")


def test_quality_counts_and_model(spark, odd, empty):
    assert quality_rules.repeated_words(b"a b c x a b c".split()) == 6
    assert quality_rules.repeated_words(b"a a a a".split()) == 4
    assert quality_rules.text_counts("a b\nc\n\na b\n \n#c|", b"a b c a b #c|".split()) == (6, 8, 2, 1, 0)
    rows = labelled(spark, lambda words: " ".join(w + "***" for w in words), 1)
    model = quality_rules.train(rows.where("doc_id < 200"), rows.selectExpr("doc_id", "1 - bad AS quality"))
    judged = rows.where("doc_id >= 200").select("bad", quality_rules.quality("text", model)["kept"].alias("kept")).collect()
    assert all(r.kept != bool(r.bad) for r in judged)
    nothing = quality_rules.train(empty, rows.selectExpr("doc_id", "1 - bad AS quality"))
    assert odd.where(quality_rules.quality("text", nothing)["kept"]).count() == 0  # all are too short


def test_text_without_spaces_is_read_to_its_end():
    word = ("日本語の文" * 100 + "終わり").encode()
    edged = b"<" + word + b">"
    assert list(quality_rules.word_features(word)) == [zlib.crc32(x) % quality_rules.BUCKETS for x in (word, *(edged[i : i + 3] for i in range(len(word))))]
    weights = np.zeros(quality_rules.BUCKETS, np.float32)
    weights[zlib.crc32("終".encode()) % quality_rules.BUCKETS] = 40
    score = quality_rules.QualityModel(weights).scorer()
    assert score([word]) > score([word[:-9]]) == 0.5


def test_toxicity_chain_on_unseen_rows(spark, odd):
    rows = labelled(spark, lambda words: " ".join([*words, "idiot", "worthless"]), 2)
    chain = toxicity.train_chain(rows.where("doc_id < 200").withColumnRenamed("bad", "toxic"), ["toxic"], toxicity.KINDS)
    assert [name for name, *_ in chain.links] == ["kind_1", "kind_2", "toxic"]
    scored = rows.where("doc_id >= 200").select("bad", toxicity.toxicity("text", chain)["toxic"].alias("p")).collect()
    assert all((r.p >= toxicity.THRESHOLD) == bool(r.bad) for r in scored)
    assert odd.select(toxicity.toxicity("text", chain)["toxic"].alias("p")).where("p >= 0.5").count() == 0


def test_kinds_of_toxic_rows_share_their_words():
    # Made-up word numbers: 0 and 1 stand in one kind of marked rows, 2 and 3 in the other, 4 to 9 anywhere.
    rng = random.Random(5)
    held = [[*((0, 1) if i % 4 == 0 else (2, 3) if i % 4 == 1 else ()), *rng.sample(range(4, 10), 3)] for i in range(200)]
    x = linear.Sparse(np.repeat(np.arange(200), [len(h) for h in held]), np.array(sum(held, [])), np.ones(sum(map(len, held))), (200, 10))
    marked = np.arange(200) % 4 < 2
    groups = toxicity.kinds_of(x, marked.astype(float), 2)
    assert (groups.sum(axis=1) == marked).all() and {tuple(groups[i::4].sum(axis=0)) for i in (0, 1)} == {(50, 0), (0, 50)}
    assert not toxicity.kinds_of(x, np.zeros(200), 2).any()


def test_warc_derivatives_refer_to_their_response(spark):
    page = b"<html><title>A &amp; B</title><script>x</script><p>One<p>Two <a href='/next'>more</a></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Source: made up\r\n\r\n" + page
    rows = spark.createDataFrame([(1, {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/"}, bytearray(block)), (2, {}, None), (3, None, bytearray(b""))], "page int, headers map<string,string>, block binary")
    records = warc.derived_records(rows).collect()
    meta, text = [r for r in records if r.page == 1]
    assert meta.headers["WARC-Refers-To"] == text.headers["WARC-Refers-To"] == "<urn:uuid:1>"
    assert bytes(text.block).decode() == "A & B\nOne\nTwo more"
    assert text.headers["WARC-Source-Payload-Digest"] == warc.digest(page)
    assert all(x in bytes(meta.block).decode() for x in (warc.digest(block), "X-Source: made up", "outlink: /next", "title: A & B"))
    assert {r.page for r in records} == {1, 3}


def warc_text(headers, body):
    """Conversion text of a made-up response, or None without such a record."""
    records = warc.derive({}, b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body)
    assert records[0][0]["WARC-Type"] == "metadata" and f"source-payload-digest: {warc.digest(body)}" in records[0][1].decode()
    return records[1][1].decode() if len(records) > 1 else None


def test_warc_bodies_are_unpacked():
    page = "<p>Été <b>one</b></p>two".encode()
    chunks = b"5\r\n" + page[:5] + b"\r\n" + f"{len(page) - 5:x};x=1".encode() + b"\r\n" + page[5:] + b"\r\n0\r\n\r\n"
    packed = gzip.compress(page)
    raw = zlib.compressobj(wbits=-15)
    html = b"Content-Type: text/html; charset=utf-8"
    for headers, body in ((b"", page), (b"\r\nTransfer-Encoding: chunked", chunks), (b"\r\nContent-Encoding: gzip", packed), (b"\r\ncontent-encoding: gzip", gzip.compress(page[:9]) + gzip.compress(page[9:])),
                          (b"\r\nContent-Encoding: deflate", zlib.compress(page)), (b"\r\nContent-Encoding: deflate", raw.compress(page) + raw.flush()), (b"\r\nContent-Encoding: gzip", page),
                          (b"\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked", f"{len(packed):x}".encode() + b"\r\n" + packed + b"\r\n0\r\n\r\n")):
        assert warc_text(html + headers, body) == "Été one\ntwo"
    assert warc_text(html + b"\r\nContent-Encoding: br", b"\x8b\x01\x80") is None
    assert warc_text(b"Content-Type: image/png", b"\x89PNG\r\n") is None and warc_text(b"X: y", b"\x89PNG\0") is None
    assert warc_text(b"X: y", page) == "Été one\ntwo"


def test_malformed_pages_are_read_in_one_pass():
    start = time.monotonic()
    for part in "<!--", "<script>", "<", "<title>", "<a href=", "<a ", "<p ", "&", "<!-- --", "</", "<a href = ":
        warc.derive({}, b"x <b>kept</b> " + part.encode() * (1_000_000 // len(part)))
    assert time.monotonic() - start < 11
    assert warc_text(b"Content-Type: text/html", b"one<!-- a --> two <SCRIPT>x</script > three <!-- no end") == "one two three"
