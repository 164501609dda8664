"""Conversations come back from their formatted text; URLs get the verdict of the longest rule."""

import itertools
import re

import pytest

from safra.llm import chat, urls


def test_conversations_round_trip(spark):
    # Made-up turns, some with the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "a<\\|b<|im_sep|>"),
             (1, 2, "assistant", None), (1, 2, "assistant", "c\n"), (2, None, None, ""), (2, 0, "user", "x" * 100_000)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    done = chat.formatted_conversations(df)
    back = {r[0]: [tuple(t) for t in r[1]] for r in done.select("conv_id", chat.read_turns(done["formatted"])).collect()}
    assert back[1] == [(r, t or "") for _, _, r, t in turns[:4]]
    assert back[2] == [("", ""), ("user", "x" * 100_000)]
    first = done.where("conv_id = 1").first()
    assert first["formatted"].count(chat.START) == 2
    assert "".join(s["text"] for s in first["segments"]) == first["formatted"]
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_urls_follow_rules_then_the_list(spark):
    rules = {"org/": "block", "example.org/docs/": "allow"}
    pages = {"http://a.org/x": "block", "https://www.Example.org/docs/1?q": "allow", "http://org.com/": "allow",
             "http://m.bad.com/page/": "block", "https://bad.com/page.html#top": "block", "http://bad.com/other": "allow",
             "no address": "allow", None: "allow"}
    df = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(pages)], "page_id long, url string, note string")
    listed = spark.createDataFrame([("http://www.bad.com/page",), (None,)], "url string")
    assert {r["url"]: r["verdict"] for r in urls.judged(df, listed, rules).collect()} == pages
    assert urls.judged(df, listed.limit(0), rules).where("verdict = 'block'").count() == 1
    assert urls.judged(df.limit(0), listed, rules).count() == 0


def read_by_hand(url, rules, listed):
    """Host, path, rule and verdict of one URL, by plain string steps."""
    host = path = ""
    if url and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules[rule] if rule else "block" if url in listed else "allow"


@pytest.mark.parametrize("most_words", [1, urls.MOST_WORDS])
def test_every_url_is_read_and_judged_as_by_hand(spark, monkeypatch, most_words):
    # A filter of one word is full, so that every URL has to pass the exact join.
    monkeypatch.setattr(urls, "MOST_WORDS", most_words)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    hosts = ["net", "a.NET", "anet", "Example.net", "x.example.net", "example.com", "b.org", "ÄÖ.org", "shop.io", ""]
    paths = ["", "/", "/en", "/en/1", "/de/", "/de/a://b", "/fr/x\ny", "?q=/de/", "#/en/", "/page/é?a#b"]
    pages = [f"{scheme}://{host}{path}" for scheme, host, path in itertools.product(["http", ""], hosts, paths)]
    pages += [None, "", "example.net/en/", "://", pages[0]]
    listed = [f"http://shop.io/{i}" for i in range(100)]
    pages += listed[::9] + [f"http://shop.io/free/{i}" for i in range(100)]
    got = urls.judged(spark.createDataFrame([(u,) for u in pages], "url string"),
                      spark.createDataFrame([(u,) for u in listed], "url string"), rules)
    found = sorted(map(repr, map(tuple, got.select("url", "host", "path", "rule", "verdict").collect())))
    assert found == sorted(repr((u, *read_by_hand(u, rules, listed))) for u in pages)
