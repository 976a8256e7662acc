"""Web archives, importance resampling and collocations against plain Python on small made-up tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketweave.llm import collocations, importance_resampling, web_archives

PAGES = "page_id long, url string, html string, digest string, position int"


def made_up_pages() -> list[tuple]:
    rng = random.Random(3)
    bodies = ["", "<p>é</p>", "a\r\n\r\nb", "tail\r\n", "tail\r", "\r\n\r\n", "WARC/1.1\r\n\r\n", "x" * 70_000]
    hosts = ["http://www.example.com", "https://example.com", "http://b.example.org:80", "ftp://Example.COM"]
    rows = [(n, f"{rng.choice(hosts)}/{n % 7}?q={n % 3}#f", rng.choice(bodies) if n % 3 else f"page {n}") for n in range(300)]
    odd = [(7, None, None), (900, "no host", "once"), (901, "http://x/a\r\nb", "two"), (None, "http://x/", "page 3"), (None, None, "nobody's"), (None, None, "nobody's")]
    return [(*r, "own", 1) for r in [*rows, *odd, rows[299], rows[299], rows[4]]]


@pytest.fixture(scope="module")
def pages():
    return made_up_pages()


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def key(url: str | None) -> str | None:
    found = re.match(r"[^:]*://([^/?#]+)([^#]*)", url or "", re.DOTALL)
    return found and ",".join(reversed(found[1].lower().split("."))) + ")" + found[2]


def test_archived_pages(spark, pages, tmp_path):
    spark.createDataFrame(pages, PAGES).repartition(6).write.parquet(f"{tmp_path}/pages.parquet")
    rows = web_archives.page_captures(spark, str(tmp_path), f"{tmp_path}/warc").collect()
    latest: dict[str, int | None] = {}
    copies = Counter(digest(html) for _, _, html, *_ in pages)
    for page, _, html, *_ in pages:
        latest[digest(html)] = max(latest.get(digest(html)) or -1, -1 if page is None else page)
    expected = Counter()
    for page, url, html, *_ in pages:
        original = latest[digest(html)]
        again = copies[digest(html)] > 1 and original >= 0 and page != original
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        expected[page, len((html or "").encode()), digest(html), "revisit" if again else "response", original if again else None, key(url)] += 1
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["url_key"]) for r in rows) == expected
    rows.sort(key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(pages) + 1))
    order = [(r["url_key"] or "", -1 if r["page_id"] is None else r["page_id"]) for r in rows]
    assert order == sorted(order)


def test_archives_are_plain_warc_files(spark, tmp_path):
    """Records can be read by their lengths alone, without knowledge of how Spark splits lines."""
    table = spark.createDataFrame([(1, "http://a/", "one\r\n\r\n"), (2, "http://a/", "one\r\n\r\n"), (3, "http://b/", "é")], "capture_id long, url string, payload string")
    web_archives.write_archives(table.selectExpr("*", "timestamp'2026-01-02 03:04:05' as captured_at"), f"{tmp_path}/w")
    found = {}
    for file in (tmp_path / "w").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            found[fields[b"WARC-Record-ID"]] = fields[b"WARC-Type"], fields[b"WARC-Date"], rest[:size].partition(b"\r\n\r\n")[2]
            data = rest[size + 4 :]
    date = b"2026-01-02T03:04:05.000000Z"
    assert found == {
        b"<urn:capture:1>": (b"revisit", date, b""), b"<urn:capture:2>": (b"response", date, b"one\r\n\r\n"), b"<urn:capture:3>": (b"response", date, "é".encode()),
    }


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archives.page_captures(spark, str(tmp_path)).count() == 0


def test_small_payloads_are_kept(spark, tmp_path):
    table = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")], "capture_id long, payload string").selectExpr("*", "null as url", "null as captured_at")
    web_archives.write_archives(table, f"{tmp_path}/w", least_bytes=3)
    assert {r["capture_id"]: r["record_type"] for r in web_archives.read_archives(spark, f"{tmp_path}/w").collect()} == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_merging_sorted_pieces():
    rng = random.Random(2)
    for pieces in (0, 1, 2, 7, 40):
        lists = [sorted((rng.randrange(50), rng.randrange(3), n) for n in range(rng.randint(1, 30))) for _ in range(pieces)]
        merged = list(web_archives.merge_sorted(iter(sorted(lists)), 2))
        assert [r[:2] for r in merged] == sorted(r[:2] for piece in lists for r in piece)
        assert Counter(merged) == Counter(itertools.chain(*lists))


TEXTS = "doc_id long, text string, lang string, weight long, score long, rank string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    common = ["New", "york", "état", "of", "the", "art", "x1", "\x1c\x00", "İ", "rain"]
    odd = [None, "", " \t", "...", "one", "a  b\tc", "A" * 300, "new york. New  York; new\nyork"]
    out = [" ".join(rng.choice(common) + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(1, 90))) for _ in range(80)]
    return [(n, t, ["en", "en", "de", None][n % 4]) for n, t in enumerate([*out, *odd])]


def test_drawn_documents(spark, texts, tmp_path):
    texts = [*texts, texts[0], texts[0], (None, texts[1][1], None), (None, texts[1][1], None)]
    targets = ["state of the art in New York", None, "", "the rain of york"]
    spark.createDataFrame([(*t, 0, 0, "") for t in texts], TEXTS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, t) for t in targets], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def buckets(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[a : a + k]).encode()) % 10_000 for k in (1, 2, 3) for a in range(len(w) - k + 1)]

    corpus, target = (Counter(b for text in all_texts for b in buckets(text)) for all_texts in ([t[1] for t in texts], targets))
    s_all, t_all = corpus.total(), target.total()
    scored = []
    for doc, text, _ in texts:
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in buckets(text))
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text)) >= 20))
    for percent, draw in ((5, None), (100, 100), (40, 40), (0, 0)):
        able = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
        drawn = able[: percent * len(able) // 100]
        expected = Counter((*r[:4], n) for n, r in enumerate(drawn, 1)) + (Counter((*r[:4], None) for r in scored) - Counter((*r[:4], None) for r in drawn))
        if draw is None:
            got = importance_resampling.benchmark_like_documents(spark, str(tmp_path))
        else:
            tables = [spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("documents", "benchmark")]
            got = importance_resampling.draw_documents(*tables, percent=draw)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert Counter(map(tuple, got.collect())) == expected


def test_nothing_to_draw(spark):
    nothing = spark.createDataFrame([], TEXTS)
    assert importance_resampling.draw_documents(nothing, nothing).count() == 0


def test_smallest_values(spark):
    values = [-(1 << 63), -5, -5, 0, 3, 3, 3, (1 << 63) - 1]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    for n, value in enumerate(values, 1):
        assert importance_resampling.nth_smallest(table, "v", n) == (value, values.index(value))


def test_buckets_of_a_text_in_parts(monkeypatch):
    text = "Été one two, three four  five six " * 9
    whole = Counter(b for _, part in importance_resampling.feature_buckets(text.encode()) for b in part.tolist())
    for size in (1, 5, 23):
        monkeypatch.setattr(importance_resampling, "_PART_BYTES", size)
        parts = list(importance_resampling.feature_buckets(text.encode()))
        assert Counter(b for _, part in parts for b in part.tolist()) == whole and sum(n for n, _ in parts) == 63


def phrase_counts(texts):
    """Occurrences of all runs of up to four words, and of all words, by language."""
    runs, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            runs[lang or "und"].update(tuple(words[a : a + k]) for k in range(1, 5) for a in range(len(words) - k + 1))
    return runs, total


def expected_collocations(texts, least, top=2000):
    runs, total = phrase_counts(texts)
    for lang, counts in runs.items():
        found = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        rows = []
        for phrase, a in found.items():
            inside = (n for q, n in found.items() if len(q) > len(phrase) and any(q[k : k + len(phrase)] == phrase for k in range(len(q))))
            if any(100 * n >= 80 * a for n in inside):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_collocations(spark, texts, tmp_path):
    texts = [*texts * 6, *texts[:9]]
    spark.createDataFrame([(*t, 0, 0, "") for t in texts], TEXTS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = collocations.document_collocations(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = sorted(expected_collocations(texts, 30))
    assert expected and sorted(map(tuple, got.collect())) == expected
    # few counters make many partitions and lower often; a tiny filter lets everything through
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for options in ({"counters": 300}, {"filter_bits": 8}):
        got = collocations.mine_collocations(docs, least=20, top=7, **options)
        assert sorted(map(tuple, got.collect())) == sorted(expected_collocations(texts, 20, 7))


def test_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], TEXTS)).count() == 0
    assert collocations.mine_collocations(spark.createDataFrame([(1, None, None, 0, 0, "")], TEXTS)).count() == 0


def test_summaries_keep_what_is_frequent():
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.integers(0, 1 << 32, 40_000, np.uint32), np.repeat(np.arange(50, dtype=np.uint32), 30)])
    rng.shuffle(values)
    summary = collocations.Summary(30, len(values) // 30 + 1)
    for part in np.array_split(values, 60):
        summary.add(*np.unique(part, return_counts=True))
    assert set(range(50)) <= set(summary.survivors().tolist()) and len(summary.keys) <= len(values) // 30 + 1
    small = collocations.Summary(30, 3)  # too few counters for so many values: it takes more
    small.add(*np.unique(values, return_counts=True))
    assert set(range(50)) <= set(small.survivors().tolist())


def test_marks_take_no_more_than_their_bits():
    keys = np.array([0, 7, 1 << 31, (1 << 32) - 1], np.uint32)
    tracemalloc.start()
    marked = collocations._marked(keys, 1 << 24)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(np.unpackbits(np.frombuffer(marked, np.uint8), bitorder="little")).tolist() == [0, 1 << 23, (1 << 24) - 1]
    assert peak < 3 * len(marked)


def test_counted_phrases_leave_in_small_batches(monkeypatch):
    monkeypatch.setattr(collocations, "_SENT_AT_ONCE", 4)
    block = collocations.Block([("en", "a bc d a bc é".encode(), 0), ("de", b"a bc", 0)])
    tally = collocations.Tally()
    for length in (1, 2):
        tally.add(block, length, *block.runs(length))
    batches = tally.rows()
    assert max(b.num_rows for b in batches) <= 4
    assert Counter({tuple(row.values())[:2]: row["n"] for b in batches for row in b.to_pylist()}) == Counter(
        {("en", "a"): 2, ("en", "bc"): 2, ("en", "d"): 1, ("en", "é"): 1, ("de", "a"): 1, ("de", "bc"): 1}
        | {("en", "a bc"): 2, ("en", "bc d"): 1, ("en", "d a"): 1, ("en", "bc é"): 1, ("de", "a bc"): 1}
    )


def test_each_core_sends_its_counts_once(spark, texts):
    """However many parts the texts are in."""
    docs = spark.createDataFrame([(*t, 0, 0, "") for t in texts], TEXTS).select("lang", "text").where("lang is not null").repartition(50)
    everything = collocations.RunFilter(1, 8)
    everything.put(0, b"\xff")
    counts = collocations.count_marked_runs(docs, everything)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in plan
    assert counts.where("words = 0").count() == docs.select("lang").distinct().count()


def test_long_texts_in_parts(monkeypatch):
    text = "a b c d, e f g.h i  j\tk a b c d " * 6
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "xx"], "text": [text, "a b c"]})

    def runs():
        return Counter((b.languages[b.part[w]], b.phrase(w, k)) for b in collocations._blocks(iter([batch])) for k in range(1, 5) for w in b.runs(k)[0].tolist())

    whole = runs()
    counts, _ = phrase_counts([(0, text, "en"), (0, "a b c", "xx")])
    assert whole == {(lang, " ".join(p).encode()): n for lang, found in counts.items() for p, n in found.items()}
    for size in (1, 6, 40):
        monkeypatch.setattr(collocations, "_BLOCK_BYTES", size)
        assert runs() == whole
