import random

import pytest

from retailspark.llm.url_filter import filter_captures, host_of, validity_intervals

URLS = ["http://a.example.com/x", "https://EXAMPLE.com:80/?q=http://b.org", "ftp://u:p@b.a.example.com.", "no url", None, "",
        "http://[::1]:8080/", "http://localhost/", "https://notexample.com#a.example.com"]
HOSTS = ["a.example.com", "example.com", "b.a.example.com", None, None, None, "[::1]", "localhost", "notexample.com"]


def test_hosts(spark):
    rows = spark.createDataFrame(list(enumerate(URLS)), "n int, url string")
    assert [r[0] for r in rows.orderBy("n").select(host_of(rows["url"])).collect()] == HOSTS


def blocked(host, day, entries):
    """Longest domain in force that day, replaying the log of each category."""
    labels = (host or "").split(".")
    for n in range(max(1, len(labels) - 1)):
        domain = ".".join(labels[n:])
        for category in ("ads", "malware"):
            log = sorted((e[3], e[2]) for e in entries if e[:2] == (domain, category) and None not in e and e[3] <= day)
            if log and min(listed for when, listed in log if when == log[-1][0]):
                return domain, category
    return None, None


@pytest.mark.parametrize("seed", [1, 2])
def test_captures_against_a_replayed_log(spark, seed):
    pick = random.Random(seed)
    domains = ["example.com", "a.example.com", "b.a.example.com", "localhost", "com", None]
    entries = [(pick.choice(domains), pick.choice(["ads", "malware"]), pick.choice([True, False, True]),
                pick.choice([*range(20), None])) for _ in range(60)]
    captures = [(i, URLS[i % len(URLS)], i % 23, "extra") for i in range(200)]
    found = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetch_time int, domain string"),
                            spark.createDataFrame(entries, "domain string, category string, listed boolean, entry_time int"))
    rows = {r["page_id"]: r for r in found.collect()}
    assert len(rows) == len(captures)
    for i, _, day, _ in captures:
        expected = blocked(HOSTS[i % len(URLS)], day, entries)
        assert (rows[i]["matched_domain"], rows[i]["category"]) == expected
        assert rows[i]["blocked"] == (expected[0] is not None)


def test_no_entries_and_no_captures(spark):
    entries = spark.createDataFrame([], "domain string, category string, listed boolean, entry_time int")
    captures = spark.createDataFrame([(1, "http://a.b/", None)], "page_id long, url string, fetch_time int")
    assert validity_intervals(entries).count() == 0
    assert [r["blocked"] for r in filter_captures(captures, entries).collect()] == [False]
    assert filter_captures(captures.limit(0), entries).count() == 0
