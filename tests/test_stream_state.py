"""Windows and sessions kept over micro-batches, restarts and late files; all input is made up."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter, defaultdict

from basketweave.plans.batch import mine_rules
from basketweave.streaming.sessions import SessionKeeper, read_sessions, session_rules, start_session_stream
from basketweave.streaming.windows import late_lines, start_counting_stream, window_bestsellers

UTC = datetime.timezone.utc


def test_bestsellers_of_windows(spark, tmp_path):
    inbox, state, progress = tmp_path / "inbox", str(tmp_path / "state"), str(tmp_path / "progress")
    inbox.mkdir()
    first = datetime.date(2026, 3, 1)
    sold: dict[datetime.date, list[set]] = defaultdict(list)

    def deliver(day, days_late, lines, name):
        date = first + datetime.timedelta(day)
        path = inbox / f"d={date}_{name}.txt"
        path.write_text("\n".join(lines))
        arrived = datetime.datetime.combine(date, datetime.time(23, 59), UTC) + datetime.timedelta(days_late)
        os.utime(path, (arrived.timestamp(),) * 2)
        if days_late <= 3:
            sold[date] += [b for line in lines if (b := {i.strip() for i in line.split(",")} - {""})]

    def run(files=1):
        start_counting_stream(spark, str(inbox), state, progress, max_files_per_trigger=files).awaitTermination()
        return {(r["window_start"], r["item"]): (r["support_count"], r["support"]) for r in window_bestsellers(spark, state, 0.4, 3).collect()}

    def expected():
        out = {}
        for start in {d - datetime.timedelta(k) for d in sold for k in range(3)}:
            baskets = [b for k in range(3) for b in sold.get(start + datetime.timedelta(k), [])]
            counts = Counter(i for b in baskets for i in b)
            out |= {(start, i): (n, n / len(baskets)) for i, n in counts.items() if n >= 0.4 * len(baskets)}
        return out

    assert window_bestsellers(spark, state, 0.4).count() == 0
    deliver(0, 0, ["a, b,a", " ,", "a"], "one")
    deliver(2, 0, ["b", "b,c"], "two")
    deliver(1, 4, ["z", "", "z"], "too-late")
    assert run() == expected()
    deliver(0, 3, ["c", "c", "a,c"], "late")  # a late file changes windows that were there before
    deliver(6, 0, ["a"], "next")
    assert run(2) == expected() and (first, "c") in expected()
    assert run() == expected()
    (inbox / "no-date.txt").write_text("q")
    assert run() == expected()
    assert sorted((r["line"], r["sale_date"]) for r in late_lines(spark, state).where("sale_date is not null").collect()) == [
        ("", first + datetime.timedelta(1)), ("z", first + datetime.timedelta(1)), ("z", first + datetime.timedelta(1)),
    ]
    assert [r["line"] for r in late_lines(spark, state).where("sale_date is null").collect()] == ["q"]


EVENTS = "event_id long, ts timestamp, user_id long, event_type string, start long"


def made_up_events():
    rng = random.Random(6)
    begin = datetime.datetime(2026, 1, 1)
    rows = [(n, begin + datetime.timedelta(hours=rng.randrange(0, 200)), rng.randrange(6), rng.choice(["view", "buy ", "click", "error"]), 1) for n in range(160)]
    rows += [(n, begin + datetime.timedelta(seconds=n * 997), 77, "view", 1) for n in range(300)]  # always busy
    exact = datetime.timedelta(hours=8)
    rows += [(900, begin, 50, "view", 1), (901, begin + exact, 50, "buy", 1), (902, begin + 2 * exact + datetime.timedelta(microseconds=1), 50, "click", 1)]
    odd = [(903, None, 1, "view", 1), (904, begin, None, "view", 1), (905, begin, 1, None, 1), (906, begin, 1, "　 ", 1)]
    rows = [*rows, *rows[:20], *odd]
    rng.shuffle(rows)
    return rows


def expected_sessions(rows) -> Counter:
    users = defaultdict(list)
    for _, at, user, kind, _ in set(rows):
        if at and user is not None and kind and kind.strip():
            users[user].append((at, kind.strip()))
    found = Counter()
    for user, events in users.items():
        session = []
        for at, kind in [*sorted(events), (datetime.datetime.max, "")]:
            if session and at - session[-1][0] > datetime.timedelta(hours=8):
                found[str(user), session[0][0], session[-1][0], tuple(sorted({k for _, k in session}))] += 1
                session = []
            session.append((at, kind))
    return found


def sessions_in(spark, folder) -> Counter:
    return Counter((r["user"], r["start"], r["end"], tuple(r["items"])) for r in read_sessions(spark, folder).collect())


def test_sessions_over_batches_and_restarts(spark, tmp_path):
    rows = made_up_events()
    inbox, folder = str(tmp_path / "inbox"), str(tmp_path / "sessions")

    def run():
        events = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(inbox)
        start_session_stream(spark, events, folder, str(tmp_path / "progress")).awaitTermination()

    assert read_sessions(spark, folder).count() == 0
    for part in (rows[:200], rows[200:]):
        spark.createDataFrame(part, EVENTS).repartition(2).write.mode("append").parquet(inbox)
        run()
    expected = expected_sessions(rows)
    assert sessions_in(spark, folder) == expected
    assert len([p for p in os.listdir(f"{folder}/open") if p.startswith("batch")]) <= 4
    # the last batch runs again, as after a failure before its commit
    last = max(int(p.split("=")[1]) for p in os.listdir(f"{folder}/open"))
    SessionKeeper(folder)(spark.createDataFrame(rows, EVENTS), last)
    assert sessions_in(spark, folder) == expected
    baskets = spark.createDataFrame([(list(items),) for *_, items in expected.elements()], "items array<string>")
    rules = {tuple(map(str, r)) for r in mine_rules(baskets, 0.1, 0.3).collect()}
    assert rules and {tuple(map(str, r)) for r in session_rules(spark, folder, 0.1, 0.3).collect()} == rules


def test_settled_sessions(spark, tmp_path):
    """With events in order, sessions can be settled early and still come out whole."""
    rows = sorted((r for r in made_up_events() if r[1]), key=lambda r: r[1])
    folder = str(tmp_path / "sessions")
    keeper = SessionKeeper(folder, late_hours=1)
    for n in range(3):
        keeper(spark.createDataFrame(rows[n * 180 : (n + 1) * 180], EVENTS), n)
    assert sessions_in(spark, folder) == expected_sessions(rows)
    assert spark.read.parquet(f"{folder}/settled").count() > 10
