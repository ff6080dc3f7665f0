"""URL rules against a plain version, and the learned model."""

from __future__ import annotations

import re

import pytest

from cdrscope.llm.queries import URL_RULES, page_verdicts
from cdrscope.llm.urls import judge_urls, train_url_model
from cdrscope.sources.tables import read_table

ODD_URLS = [None, "", "no scheme/x", "HTTP://WWW.Example.ORG", "x://example.org?q=/es/", "://com/fr/", "a://b://com/fr/",
            "http://notcom/fr/1", "http://a.com/fr/#x?y", "http://example.org/en/1", "http://\u0130.org/\n/a"]


def expected(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = [r for r in URL_RULES for domain, _, rest in [r.partition("/")]
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + rest)]
    return host, path, max(fits, key=len, default=None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules(spark, data_dir, folder):
    urls = {r["page_id"]: r["url"] for r in read_table(spark, f"{data_dir}/{folder}", "pages").collect()}
    rows = page_verdicts(spark, f"{data_dir}/{folder}").collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == expected(urls[r["page_id"]])
        assert r["verdict"] == URL_RULES.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block")


def test_odd_urls_and_empty_tables(spark):
    pages = spark.createDataFrame(list(enumerate(ODD_URLS)), "page_id long, url string")
    rows = judge_urls(pages, URL_RULES).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows} == {
        i: expected(url) for i, url in enumerate(ODD_URLS)}
    assert judge_urls(pages.where("false"), URL_RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, {}).collect()} == {"allow"}


def test_the_model_learns_from_the_form_of_urls(spark):
    """Made-up hosts: bad pages have long paths full of digits."""
    def page(i):
        bad = i % 2
        path = f"{'0' if bad else 'a'}{i * 7919}" * (4 if bad else 1) if bad else "about"
        return f"http://h{i % 10}.net/{path}", f"h{i % 10}.net", f"/{path}", float(bad)

    rows = spark.createDataFrame([page(i) for i in range(600)], "url string, host string, path string, label double")
    model = train_url_model(rows.where("hash(url) % 3 != 0"), rounds=3)
    tested = model.predict(rows.where("hash(url) % 3 = 0").drop("label")).join(rows, ["url", "host", "path"]).collect()
    assert sum(r["prediction"] == r["label"] for r in tested) > 0.95 * len(tested)
