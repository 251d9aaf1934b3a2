"""URL rules against plain Python. All urls are made up for the tests."""

import random
import re
import time
from itertools import combinations

import pytest

from clickpulse.llm.url_filter import filter_urls, merge_companions, mine_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def expected(url):
    host, path = (m[1], m[2]) if (m := re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")) else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [r for r in RULES if (h := r.split("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r[len(h):])]
    return host, path, max(fits, key=len, default=None)


def test_urls(spark):
    urls = [f"https://{h}{p}" for h in ("a.example.net", "EXAMPLE.com", "x.example.org", "notexample.net", "shop.example.com") for p in ("/en/1", "/de/2?x=/fr/", "/fr/3#a", "", "?q=/en/", "/spam/offer/9")] * 3
    urls += [None, "", "no scheme", "http://", "HTTP://É.net/Ü\n/x", "a://b://c.net/d"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in filter_urls(pages).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        assert tuple(found[i])[1:4] == expected(url)
        assert found[i]["verdict"] == RULES.get(found[i]["rule"], found[i]["verdict"])
    assert {found[i]["verdict"] for i, u in enumerate(urls) if u == "https://shop.example.com/en/1"} == {"allow"}  # although /de/ of the same site is blocked
    assert filter_urls(pages.limit(0)).count() == 0


def test_mined_rules_judge_what_no_site_rule_fits(spark):
    urls = [f"https://s{i}.example.net/casino/{i}" for i in range(40)] + [f"https://s{i}.example.org/fr/news/{i}" for i in range(40)]
    pages = spark.createDataFrame([*enumerate(urls), (900, "https://new.example.com/casino/1"), (901, "https://new.example.com/news/1"), (902, "https://new.example.com/other")], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in filter_urls(pages).collect()}
    assert (found[900], found[901], found[902]) == ("block", "allow", "allow")


def test_names_with_digits_are_mined(spark):
    urls = [f"https://www.example.net/casino24/{i}" for i in range(40)] + [f"https://www.example.org/fr/news/2024-05-{i}" for i in range(40)]
    pages = spark.createDataFrame([*enumerate(urls), (900, "https://new.example.com/casino24/1"), (901, "https://new.example.com/24/1")], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in filter_urls(pages).collect()}
    assert (found[900], found[901]) == ("block", "allow")


def test_rules_are_those_of_a_plain_miner(spark):
    rng = random.Random(4)
    rows = [(sorted(rng.sample("abcdef", rng.randrange(1, 5))), rng.choice(["block", "block", "allow", None])) for _ in range(60)]
    rows += [(["a", "b"], "block")] * 9 + [(["c", "e"], "allow")] * 9
    confidence, support = {}, {}
    for size in range(1, 5):
        for tokens in combinations("abcdef", size):
            verdicts = [v for t, v in rows if set(tokens) <= set(t)]
            for verdict in ("allow", "block"):
                if verdicts.count(verdict) >= 0.05 * len(rows) and verdicts.count(verdict) >= 0.5 * len(verdicts):
                    confidence[tokens, verdict], support[tokens, verdict] = verdicts.count(verdict) / len(verdicts), verdicts.count(verdict) / len(rows)
    kept = {(t, v) for (t, v), c in confidence.items() if not any(confidence.get((s, v), 0) >= c for s in combinations(t, len(t) - 1))}
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.5).collect()
    assert {(tuple(r["tokens"]), r["verdict"]) for r in found} == kept and len(found) == len(kept) > 5
    for r in found:
        assert r["confidence"] == pytest.approx(confidence[tuple(r["tokens"]), r["verdict"]])
        assert r["support"] == pytest.approx(support[tuple(r["tokens"]), r["verdict"]])


def test_tokens_that_go_together_are_one_item(spark):
    rows = [["a", "b", "x"]] * 10 + [["a", "b"]] * 9 + [["a", "y"]] + [["c", "x"]] * 10
    df = spark.createDataFrame([(r,) for r in rows], "tokens array<string>")
    assert {tuple(r[0]) for r in df.select(merge_companions(df, 0.1)).collect()} == {("a", "x"), ("a",), ("c", "x")}


@pytest.mark.parametrize("kept", [1.0, 0.95])
def test_shared_query_strings_don_t_slow_the_mining(spark, kept):
    rng = random.Random(1)
    names = [f"utm_{c}" for c in "abcdefghijklmnopqrst"]
    urls = [f"https://www.example.net/casino/{i}?" + "&".join(f"{n}=1" for n in names if rng.random() < kept) for i in range(100)]
    urls += [f"https://www.example.org/fr/{rng.choice(['news', 'sport', 'art'])}/{i}" for i in range(900)] + [f"https://www.example.com/{i}" for i in range(1000)]
    pages = spark.createDataFrame([*enumerate(urls), (9000, "https://x.example.com/casino/1"), (9001, "https://x.example.com/sport")], "page_id long, url string").repartition(4)
    start = time.time()
    found = {r["page_id"]: r["verdict"] for r in filter_urls(pages).collect()}
    assert time.time() - start < 60
    assert len(found) == len(urls) + 2 and (found[9000], found[9001]) == ("block", "allow")
