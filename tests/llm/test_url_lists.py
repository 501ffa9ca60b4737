"""Dated domain lists against replaying the entries for each capture."""

from __future__ import annotations

import datetime as dt
import random

from recurra.llm.url_lists import host_of, judge_captures


def replay(url_host, when, entries):
    out = set()
    for name in {e[0] for e in entries}:
        for domain in {e[1] for e in entries if e[0] == name}:
            past = [(at, listed) for n, d, at, listed in entries if (n, d) == (name, domain) and at <= when]
            if past and max(past)[1] and f".{url_host}".endswith(f".{domain}"):
                out.add(name)
    return sorted(out)


def test_replay(spark):
    rng = random.Random(7)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
    hosts = ["a.com", "b.a.com", "c.b.a.com", "aa.com", "com", "x.org", "y.x.org"]
    entries = [(rng.choice(["spam", "adult"]), rng.choice(hosts), day(), rng.random() < 0.6) for _ in range(80)]
    captures = [(i, rng.choice(hosts), day()) for i in range(300)]
    rows = [(i, f"https://u@{h.upper()}.:80/p?q=http://a.com", t, "x") for i, h, t in captures]
    odd = [(900, None, day(), "x"), (901, "a.com/", day(), "x"), (902, "http://a.com", None, "x"), (903, f"http://{'a.' * 50_000}com", day(), "x"), rows[0]]
    got = judge_captures(spark.createDataFrame(rows + odd, "id long, url string, fetched_at date, lists string"),
                         spark.createDataFrame([*entries, entries[0], ("spam", None, day(), True)], "list string, domain string, changed_at date, listed boolean")).collect()
    assert len(got) == len(rows) + len(odd)
    want = {i: replay(h, t, entries) for i, h, t in captures}
    want[903] = replay("a." * 50_000 + "com", odd[3][2], entries)
    assert any(want.values())
    for r in got:
        assert r["lists"] == want.get(r["id"], []) and r["blocked"] == bool(r["lists"])


def test_overlong_hosts_have_parent_domains(spark):
    day, long = dt.date(2024, 1, 1), "x" * 300
    longest = ".".join(["y" * 49] * 5) + ".no"  # 252 characters
    hosts = {f"{'a.' * 200}bad.com": True, f"{long}.bad.com": True, f"{long}.{longest}": True, long: False, f"{'a.' * 200}good.com": False, f"{long}bad.com": False}
    entries = [("spam", d, day, True) for d in ("bad.com", longest, "x" * 254, "x" * 253)]
    got = judge_captures(spark.createDataFrame([(f"http://{h}/", day) for h in hosts], "url string, fetched_at date"),
                         spark.createDataFrame(entries, "list string, domain string, changed_at date, listed boolean")).collect()
    assert {r["url"][7:-1]: r["blocked"] for r in got} == hosts


def test_hosts_and_empty_tables(spark):
    urls = ["http://Ex.com/a", "ftp://me:pw@ex.com:21", "mailto:a@ex.com", "", "//ex.com"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(host_of("url")).collect()
    assert [r[0] for r in got] == ["ex.com", "ex.com", None, None, None]
    none = spark.createDataFrame([], "list string, domain string, changed_at date, listed boolean")
    one = spark.createDataFrame([("http://a.com", dt.date(2024, 1, 1))], "url string, fetched_at date")
    assert judge_captures(one, none).collect()[0]["blocked"] is False
    assert judge_captures(one.limit(0), none).count() == 0
