"""The text operators against plain Python on small made-up documents."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from basketweave.llm import decontamination, language_model, license_scan, personal_data, pieces, quality_rules, repeated_bytes, sharding, simhash, url_filter

SCHEMA = "doc_id long, text string, lang string, hash string, n long"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "of", "Étude", "rain", "wood", "über", "stone", "run", "quiet", "lamp", "river", "nine", "glass", "#tag", "a|b"]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))

    shared, base = prose(60), prose(150)
    texts = [prose(rng.randint(1, 200)) for _ in range(25)]
    texts += [prose(20) + shared + prose(20) for _ in range(4)] + [base, base, base.replace("rain", "snow", 1), base + " end"]
    return [*texts, None, "", " \t\n", "und " * 120, "x" * 500, "one", "line a\nline a\nline b\nline a", "\U0001f600 é ▁ \x1c\x85 tail", prose(9000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves."""
    rows = [(i, t, ["en", "de", None][i % 3], "h", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(spark, docs, nothing, texts):
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    found = by_id(quality_rules.judge_quality(docs, labels))
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        w = words(t)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {j + k for j in range(len(w) - 2) if windows[tuple(w[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (t or "").split("\n") if words(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered)), i
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert r.kept == (not r.base_failed)
    assert quality_rules.judge_quality(nothing, labels).count() == 0


def test_hash_collisions_hide_no_repeat(spark, docs, monkeypatch):
    from pyspark.sql import functions as F

    def counts():
        return {r.doc_id: r.n_repeat_words for r in quality_rules.measure_documents(docs).collect()}

    expected = counts()
    monkeypatch.setattr(quality_rules, "_window_hash", lambda *window: F.length(window[0]).cast("long"))
    assert any(expected.values()) and counts() == expected


def test_proven_cutoffs_reject(spark):
    # made-up documents: sixty different words each, poor ones with a mark on every word
    def text(i: int, mark: str) -> str:
        return " ".join(f"w{i}x{k}{mark}" for k in range(60))

    rows = [(i, text(i, "!" if i % 5 == 0 else ""), "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(4000)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels).select("doc_id", "base_failed", "kept").collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 4000, 5))


def test_cutoffs_are_proven_for_each_stratum(spark):
    # made-up labels: good texts have a twentieth of a mark for each word, poor ones one mark
    def row(i: int, stratum: str, good: bool):
        return (i, stratum, 100, 500, 0, 0, 0, 10, 5 if good else 100, 5, good)

    rows = [row(i, "en", i % 5 > 0) for i in range(8000)] + [row(i, "few", True) for i in range(50)]
    schema = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_marks long, n_capitals long, good boolean"
    chosen = quality_rules.select_cutoffs(spark.createDataFrame(rows, schema)).collect()
    assert {r["stratum"] for r in chosen} == {"en"}
    assert {r["measure"]: r["cutoff"] for r in chosen}["marks_per_word"] == 0.2


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F

    cases = [(0, 10, 0.05), (3, 400, 0.05), (90, 10_000, 0.01), (7, 9, 0.05)]
    for k, n, p in cases:
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1.0
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(exact, rel=1e-9)


def test_repeated_bytes(docs, nothing, texts):
    seen: set[bytes] = set()
    found = by_id(repeated_bytes.remove_repeats(docs))
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        raw, gone = (t or "").encode(), set()
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(raw[at : at + 100])
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), len(gone), sum(j - 1 not in gone for j in gone)), i
        assert bytes(r.kept) == bytes(b for j, b in enumerate(raw) if j not in gone)
    assert repeated_bytes.remove_repeats(nothing).count() == 0


def test_repeated_rows_are_one_document(docs, texts):
    once, twice = by_id(repeated_bytes.remove_repeats(docs)), by_id(repeated_bytes.remove_repeats(docs.union(docs)))
    assert once == twice


def test_repeats_of_rows_with_missing_or_shared_ids(spark):
    # made-up texts of random letters
    rng = random.Random(9)
    a, b, c = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(None, a), (None, b + a), (1, a), (1, c), (1, "short"), (2, c + "tail"), (2, None), (3, b)]
    found = repeated_bytes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found)
    assert left == Counter([
        (None, 300, 300, b""), (None, 600, 600, b""),
        (1, 300, 0, a.encode()), (1, 300, 0, c.encode()), (1, 5, 0, b"short"),
        (2, 304, 300, b"tail"), (2, 0, 0, b""), (3, 300, 0, b.encode()),
    ])


def test_repeats_over_small_batches(spark, docs):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole, before = by_id(repeated_bytes.remove_repeats(docs)), spark.conf.get(size)
    try:
        spark.conf.set(size, "3")
        assert by_id(repeated_bytes.remove_repeats(docs)) == whole
    finally:
        spark.conf.set(size, before)


def test_language_model(docs, nothing, texts):
    from math import log10

    train = Counter(w for i, t in texts.items() if not language_model.held_out(i) for w in [*lower(t).encode().split(), b""])
    size, kinds = sum(train.values()), len(train)
    found = by_id(language_model.score_documents(docs))
    assert found.keys() == texts.keys()
    scores = plain_byte_model(texts)
    for i, t in texts.items():
        tokens = [*lower(t).encode().split(), b""]
        r = found[i]
        assert r.held_out == language_model.held_out(i)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in train for w in tokens), size)
        assert r.base_score == pytest.approx(sum(log10((train[w] + 0.1) / (size + 0.1 * (kinds + 1))) for w in tokens))
        assert r.score == pytest.approx(scores[i])
    assert language_model.score_documents(nothing).count() == 0


def plain_byte_model(texts: dict[int, str | None]) -> dict[int, float]:
    """Prediction by partial matching, byte by byte."""
    from math import log10

    order = language_model.ORDER
    seen: dict[bytes, Counter] = {}

    def stream(t):
        return b"\n" * order + b" ".join(lower(t).encode().split()) + b"\n"

    for i, t in texts.items():
        s = stream(t)
        if not language_model.held_out(i):
            for at in range(order, len(s)):
                for k in range(order + 1):
                    seen.setdefault(s[at - k : at], Counter())[s[at]] += 1

    def code(context: bytes, byte: int) -> float:
        total, excluded = 0.0, set()
        for k in range(order, -1, -1):
            counts = {b: n for b, n in seen.get(context[order - k :], {}).items() if b not in excluded}
            if not counts:
                continue
            size = sum(counts.values()) + len(counts)
            if byte in counts:
                return total + log10(counts[byte] / size)
            total += log10(len(counts) / size)
            excluded |= counts.keys()
        return total - log10(256 - len(excluded))

    return {i: sum(code(s[at - order : at], s[at]) for at in range(order, len(s))) for i, t in texts.items() for s in [stream(t)]}


def test_rare_entries_are_joined(docs, monkeypatch):
    whole = by_id(language_model.score_documents(docs))
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", 20)
    for i, r in by_id(language_model.score_documents(docs)).items():
        assert (r.n_known, r.base_score, r.score) == (whole[i].n_known, pytest.approx(whole[i].base_score), pytest.approx(whole[i].score))


def test_benchmark_items(spark, docs, nothing, texts):
    items = [(1, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words(texts[30])[5:30]))), (2, "not in any text at all here"), (3, "two words"), (4, None), (5, " ".join(words(texts[3])[:40])), (6, " ".join(words(texts[41])[100:103])), (7, "Line A line"), (8, "the"), (9, "")]
    table = spark.createDataFrame(items, "item_id long, text string")

    def shingles(t, k):
        w = words(lower(t))
        return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)}

    def contains(t, q):
        k = min(5, len(words(q)))
        return k >= 3 and len(shingles(q, k) & shingles(t, k)) >= 0.8 * len(shingles(q, k))

    expected = {(i, j) for i, t in texts.items() for j, q in items if contains(t, q)}
    assert {j for _, j in expected} == {1, 5, 6, 7}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs.union(docs), table).collect()} == expected
    assert decontamination.contained_items(nothing, table).count() == 0
    assert decontamination.contained_items(docs, table.limit(0)).count() == 0


def test_pieces_decode_to_the_text(docs, nothing, texts):
    path = pieces.model_path()
    encoded = pieces.encode_documents(docs, path).cache()
    assert {r["doc_id"]: r["text"] for r in pieces.decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in texts.items()}
    again = by_id(pieces.encode_documents(docs.repartition(2), path))
    assert again == by_id(encoded)
    assert pieces.encode_documents(nothing, path).count() == 0


def test_document_pieces_decode_to_every_text(spark, docs, texts, scratch):
    from hashlib import sha256

    docs.write.parquet(f"{scratch}/documents.parquet")
    found = by_id(pieces.document_pieces(spark, scratch))
    assert {i: r["decoded_sha256"] for i, r in found.items()} == {i: sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_pieces_are_drawn_by_weight():
    import numpy as np

    vocabulary = pieces.Vocabulary.load(pieces.model_path())
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if i > 258}

    def ways(word: bytes):
        if not word:
            yield (), 1.0
        for k in range(1, len(word) + 1):
            options = [(ids[word[:k]], (ids[word[:k]] + 1) ** -0.5)] if word[:k] in ids else []
            options += [(int(vocabulary.byte_ids[word[0]]), (10 * len(vocabulary.pieces)) ** -0.5)] if k == 1 else []
            for i, weight in options:
                for rest, share in ways(word[k:]):
                    yield (i, *rest), weight * share

    exact = dict(ways(b" the"))
    drawn, counts = pieces.encode_texts(vocabulary, np.arange(40_000), [b" the"] * 40_000)
    got = Counter(tuple(a.tolist()) for a in np.split(drawn, np.cumsum(counts)[:-1]))
    for way, weight in exact.items():
        assert got[way] / 40_000 == pytest.approx(weight / sum(exact.values()), abs=0.012)


def test_every_piece_can_be_drawn():
    import numpy as np

    vocabulary = pieces.Vocabulary.load(pieces.model_path())
    own = {p: i for i, p in enumerate(vocabulary.pieces) if i > 258}
    for text in [" населения", " университе", " " * 16, "министратив"]:
        raw = text.encode()
        lattice = pieces.Lattice(vocabulary, [raw])
        assert vocabulary.spans(text) == [text] and own[raw] in lattice.ids
    # a piece may lie anywhere in a long word, also over its 16th character
    drawn, _ = pieces.encode_texts(vocabulary, np.arange(200), [b"x" * 15 + b"ing" + b"x" * 3000] * 200)
    assert own[b"ing"] in drawn


def test_long_words_are_drawn_by_weight():
    import numpy as np

    vocabulary = pieces.Vocabulary.load(pieces.model_path())
    word = b"information" * 12
    lattice = pieces.Lattice(vocabulary, [word])
    # exact sums of all ways to reach each byte, in logarithms
    weights = {p: np.log((i + 1) ** -0.5) for i, p in enumerate(vocabulary.pieces) if i > 258}
    single = np.log(vocabulary.byte_weight / 1e3)
    sums = [0.0]
    for end in range(1, len(word) + 1):
        ways = [sums[end - 1] + single] + [sums[a] + weights[word[a:end]] for a in range(max(0, end - 30), end) if word[a:end] in weights]
        sums.append(np.logaddexp.reduce(ways))
    first = int(lattice.first[len(word)])
    likeliest = vocabulary.pieces[lattice.ids[first]]
    assert lattice.limit[first] == pytest.approx(np.exp(sums[len(word) - len(likeliest)] + weights[likeliest] - sums[-1]))


def test_fingerprints_and_groups(docs, nothing, texts):
    import xxhash

    prints = {}
    for i, t in texts.items():
        w = lower(t).encode().split()
        grams = [b" ".join(w[j : j + 4]) for j in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_of_crowded_shards(spark, monkeypatch):
    from basketweave.llm.components import component_roots

    monkeypatch.setattr(simhash, "TREE_ROWS", 7)
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(4)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for c in centres for _ in range(60)})
    roots = component_roots(simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long")))
    assert {r["node"]: r["root"] for r in roots.collect()}.keys() == set(values)
    assert len({r["root"] for r in roots.collect()}) == 4


def test_shards(docs, nothing, texts):
    rows = sharding.shard_documents(docs.union(docs), 4).collect()
    assert len(rows) == 2 * len(texts)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert sum(sizes) == 2 * sum(len((t or "").encode()) + 1 for t in texts.values())
    # no shard is further from its share than the largest document, which stands here twice
    assert max(abs(s - sum(sizes) / 4) for s in sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_personal_data(spark, nothing):
    # made-up identifiers
    texts = {
        0: "mail x.y@mail.example.com, or a@b, é 10.0.0.255 and 10.0.0.256!",
        1: "card 4111 1111 1111 1111 not 4111 1111 1111 1112; call +1 (988) 555-2485 now",
        2: "write jo (at) example (dot) com or ann at mail dot example dot org",
        3: "dial plus one nine eight eight five five five two four eight five today",
        4: "аnn@example.com and ｊｏ＠example．com",
        5: None, 6: "", 7: "we met at noon dot to dot, one two three",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(docs))
    cut = {i: [(k, texts[i][int(a) : int(b)]) for k, a, b in (s.split(":") for s in r.spans.split(",") if s)] for i, r in found.items()}
    assert cut[0] == [("email", "x.y@mail.example.com"), ("ip", "10.0.0.255")]
    assert cut[1] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]
    assert cut[2] == [("email", "jo (at) example (dot) com"), ("email", "ann at mail dot example dot org")]
    assert cut[3] == [("phone", texts[3][5:-6])]
    assert cut[4] == [("email", "аnn@example.com"), ("email", "nn@example.com"), ("email", "ｊｏ＠example．com")]
    assert cut[5] == cut[6] == cut[7] == []
    assert (found[1].n_card, found[1].n_phone, found[2].n_email) == (1, 1, 0)
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "mail [email], or a@b, é [ip] and 10.0.0.256!" and masked[5] is None and masked[7] == texts[7]
    assert personal_data.find_personal_data(nothing).count() == 0


def masked_texts(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.mask_personal_data(docs))
    return [found[i]["text"] for i in range(len(texts))]


def test_partly_disguised_addresses_are_masked_whole(spark):
    # made-up addresses; the first has a Cyrillic letter
    texts = ["to jаne@example.com now", "to john dot smith@example.com now", "to jo@example.com dot"]
    assert masked_texts(spark, texts) == ["to [email] now", "to [email] now", "to [email] dot"]


def test_disguises_of_every_kind_are_undone(spark):
    # made-up identifiers; some letters are Cyrillic or full-width
    hidden = {
        "email": [
            "jane at example dot ca", "jane at example dot com dot au", "jane at example dot jp", "jane at mail dot example dot pl", "jane at example dot one",
            "jаne at example dot com", "jane at exаmple dоt com", "jane (at) exаmple (dot) museum", "jane ａt example dot org", "jane-four-two at example dot info",
        ],
        "phone": ["+1 415 five five five 0199", "plus 1 415 555 01 nine nine", "+1 four one five 555 0199", "plus one fоur one five 555 0199", "+1 415 555 01９９"],
        "ip": ["one nine two dot one six eight dot zero dot one", "10 dot zero dot 0 dot one", "10.zero.0.1"],
        "card": ["4111 1111 one one one one 1111", "four one one one 1111 1111 1111"],
    }
    cases = [(kind, text) for kind, texts in hidden.items() for text in texts]
    assert masked_texts(spark, [f"Так: {text}, ok" for _, text in cases]) == [f"Так: [{kind}], ok" for kind, _ in cases]


def test_plain_sentences_are_not_masked(spark):
    # made-up sentences and numbers
    texts = [
        "look at the dot in the middle", "she looked at polka dot dresses", "one two three, at noon dot to dot", "nine of 10 one day", "two plus 2 is four",
        "the one two@ sign", "at one dot",
    ]
    assert masked_texts(spark, texts) == texts
    kept = ["call +1 988 555 2485. One of us answers", "the one two@example.com", "card 4111 1111 1111 1111 one"]
    assert masked_texts(spark, kept) == ["call [phone]. One of us answers", "the one [email]", "card [card] one"]


def test_plain_emails_match_the_pattern():
    rng = random.Random(1)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice("ab.@- é") for _ in range(25))
        assert [s[:2] for s in personal_data.identifiers(text) if s[2] == "email"] == [m.span() for m in pattern.finditer(text)]


def test_licenses(spark, docs, nothing, texts):
    notices = {
        100: "Some text.\nReleased under the MIT License.\nMore",
        101: "CC BY cc-by, General Public License; ALL RIGHTS RESERVED",
        102: "This work is licensed under the GNU General Public License, version 3.",
        103: "the license of the mit under which it was released long ago",
    }
    more = spark.createDataFrame(list(notices.items()), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(docs.select("doc_id", "text").union(more)))
    assert (found[100].n_base, found[100].labels, found[100].first_word) == (0, "mit", None)
    assert (found[101].n_base, found[101].first_word, found[101].last_word, found[101].base_labels) == (4, 0, 7, "cc-by,gpl,reserved")
    assert found[102].labels == "gpl" and found[102].score == 1.0
    assert (found[100].blocks, found[102].blocks, found[103].labels) == ("mit:2:7", "gpl:0:10", "")
    for i, t in texts.items():
        assert found[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)))
    assert license_scan.scan_licenses(nothing).count() == 0


def test_notices_match_over_line_ends_and_at_any_length(spark):
    long_notice = " ".join(f"term{i}" for i in range(150))
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "word " * 77 + long_notice.replace(" ", "\n") + " word" * 50,
        "released\n" + "word " * 70 + "under the MIT license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(license_scan.scan_licenses(docs))
    assert [(found[i].labels, found[i].score) for i in range(4)] == [("mit", 1.0), ("bsd", 1.0), ("", 0.0), ("", 0.0)]
    assert by_id(license_scan.scan_licenses(docs, {"own": [long_notice]}))[2].labels == "own"


def test_matching_blocks():
    rng = random.Random(4)
    for _ in range(500):
        text, size, least = rng.choices("abcdefgh", k=rng.randint(0, 30)), rng.randint(1, 12), rng.randint(1, 4)
        fullest = max((len(set(text[i : i + size]) & set("abcd")) for i in range(len(text))), default=0)
        found = license_scan.matching_blocks(text, set("abcd"), size, least)
        assert max((held for *_, held in found), default=0) == (fullest if fullest >= least else 0)
        covered = set()
        for end in range(1, len(text) + 1):
            block = range(max(0, end - size), end)
            held = {text[i]: i for i in block if text[i] in "abcd"}
            if text[end - 1] in "abcd" and len(held) >= least:
                covered |= set(range(min(held.values()), end))
        assert {i for start, end, _ in found for i in range(start, end)} == covered
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_scattered_words_are_no_notice(spark):
    # made-up sentence with all words of a notice
    text = "this data was released last year by the office under a new rule mit students need a driving license"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert by_id(license_scan.scan_licenses(docs))[1].labels == ""


def test_very_long_runs_take_linear_time():
    # quadratic search would take hours on these
    start = time.monotonic()
    assert len(license_scan.phrase_places([b"cc", b"by"] * 300_000)) == 300_000
    for text in ("1" * 1_000_000, "1." * 500_000, " " * 1_000_000 + "dot", "a at " * 200_000, "one " * 200_000, "a@" * 500_000):
        personal_data.personal_spans(text.encode())
    assert time.monotonic() - start < 60


def test_addresses_of_numbers_match_the_pattern():
    rng, pattern = random.Random(8), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(2000):
        text = "".join(rng.choices("0123.. ", k=rng.randint(1, 40)))
        expected = [m.span() for m in pattern.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[:2] for s in personal_data.identifiers(text) if s[2] == "ip"] == expected


def test_notice_filters_lose_no_match():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(12)]
    notices = {str(i): [" ".join(rng.sample(vocabulary, rng.randint(3, 8)))] for i in range(20)}
    index = license_scan.NoticeIndex(notices, Counter(rng.choices([v.encode() for v in vocabulary], k=200)))
    for _ in range(500):
        block = {w.encode() for w in rng.sample(vocabulary, rng.randint(1, 12))}
        expected = {k: len(s & block) / len(s) for k, (n,) in notices.items() if len((s := set(n.encode().split())) & block) >= 0.9 * len(s)}
        assert dict(index.matches(block)) == pytest.approx(expected)


def test_urls(spark):
    urls = {
        0: "https://Sub.Example.ORG/en/2?x#y", 1: "http://example.org/en/17", 2: "http://example.org/es/1", 3: "http://shop.com/fr/a", 4: "x://shop.com/de/",
        5: None, 6: "no scheme", 7: "http://a.net?q=/en/", 8: "http://notexample.org/es/", 9: "ftp://EXAMPLE.org",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, n string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [(found[i].host, found[i].path) for i in (0, 5, 6, 7, 9)] == [("sub.example.org", "/en/2"), ("", ""), ("", ""), ("a.net", ""), ("example.org", "")]
    assert [found[i].rule for i in range(10)] == ["org/", "example.org/en/1", "example.org/es/", "com/fr/", "com/de/", None, None, None, "org/", None]
    assert [found[i].verdict for i in range(5)] == ["allow", "block", "block", "allow", "block"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_tells_hosts_apart(spark):
    # made-up sites: accepted ones sell books, rejected ones pills; neither's other pages have a rule
    rows = [(f"http://{kind}{i % 40}.com/{part}/{i}",) for i in range(1200) for kind, part in (("books", "fr"), ("pills", "de"), ("books", "en"), ("pills", "en"))]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string")
    free = url_filter.judge_urls(pages).where("rule is null").selectExpr("substring(host, 1, 5) as site", "verdict").groupBy("site", "verdict").count().collect()
    right = sum(r["count"] for r in free if (r["site"], r["verdict"]) in {("books", "allow"), ("pills", "block")})
    assert right > 0.9 * sum(r["count"] for r in free)
