import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ratewatch.llm.jobs import URL_RULES, url_verdicts
from ratewatch.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    score_urls,
    with_rule,
)
from ratewatch.sources.tables import create_local_df
from tests.llm.corpus import (
    to_multiset,
    read_sample_rows,
    make_input_df,
    with_conflicting_columns,
)

# All URLs in this file are synthetic.


def make_pages_df(spark, urls):
    return make_input_df(
        spark, "pages", [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def generate_urls(n, seed):
    rng = random.Random(seed)
    host_words = {
        "allow": "news wiki docs café site".split(),
        "block": "bet pills win site".split(),
    }
    verdicts = rng.choices(["allow", "block"], [2, 1], k=n)
    return [
        (
            f"http://{'-'.join(rng.choices(host_words[v], k=2))}.test/{rng.randrange(10**6)}",
            v,
        )
        for v in verdicts
    ]


def extract_ngrams(url, order):
    padded = "\x02" * (order - 1) + url + "\x03"
    return [padded[i : i + order] for i in range(len(url) + 1)]


def fit_witten_bell(urls, order):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_ngrams(url, order)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = counts_by_context[ngram[:-1]]
        if not counts:
            return lower_order_prob
        return (counts[ngram[-1]] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: np.mean(
        [math.log(probability(ngram)) for ngram in extract_ngrams(url, order)]
    )


@pytest.fixture(scope="module")
def model(spark):
    training_df = create_local_df(
        spark, generate_urls(2000, 1), "url string, verdict string"
    )
    return fit_url_model(training_df, order=4)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://M.Example.ORG/es/x?a#b": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "x://É.com/de/\n://b.org/": ("É.com", "/de/\n://b.org/", "com/de/", "block"),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = with_rule(make_pages_df(spark, cases), URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_block_rule_wins_ties_and_invalid_verdict_is_rejected(spark):
    pages_df = make_pages_df(spark, ["http://a.net/b"])
    rules = [Rule("a.net", "", "allow"), Rule("net", "/b", "block")]
    assert with_rule(pages_df, rules).first().verdict == "block"
    with pytest.raises(ValueError, match="verdict"):
        with_rule(pages_df, [Rule("net", "/", "maybe")])


def test_scores_match_reference_markov_models(spark, model):
    def is_in_training_split(url):
        return int(np.uint64(xxh64_intdigest(url, 42)).astype(np.int64)) % 5 != 0

    training_rows = [
        (url, verdict)
        for url, verdict in set(generate_urls(2000, 1))
        if is_in_training_split(url)
    ]
    urls_by_class = (
        [url for url, label in training_rows if label == verdict]
        for verdict in ("allow", "block")
    )
    score_allow, score_block = (fit_witten_bell(urls, 4) for urls in urls_by_class)
    urls = [url for url, _ in generate_urls(30, 2)] + [
        "",
        "😀\n😀😀😀😀",
        "http://" + "ab" * 100_000,
    ]
    actual = dict(score_urls(make_pages_df(spark, urls), model).collect())
    assert actual == pytest.approx(
        {url: score_block(url) - score_allow(url) for url in urls}, abs=1e-7
    )


def test_classifies_unseen_urls_with_calibrated_probabilities(spark, model):
    labels = dict(generate_urls(1500, 3))
    rows = classify_urls(make_pages_df(spark, labels), [], model).collect()
    is_blocked = np.array([labels[row.url] == "block" for row in rows])
    probabilities = np.array([row.block_probability for row in rows])
    assert np.mean([row.verdict == labels[row.url] for row in rows]) > 0.95
    assert probabilities.mean() == pytest.approx(is_blocked.mean(), abs=0.02)
    assert np.mean((probabilities - is_blocked) ** 2) < 0.03


def test_rules_override_model_on_sample(spark, sample_dir):
    rows = url_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(read_sample_rows(sample_dir, "pages"))
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, model_verdict)
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}


def test_handles_edge_case_rows_without_training_data(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "http://a.net/", "x"),
        (2, "http://a.net/", "x"),
    ]
    pages_df = with_conflicting_columns(make_input_df(spark, "pages", rows))
    classified_df = classify_urls(pages_df, URL_RULES)
    assert to_multiset(classified_df, "page_id", "url", "scored_url") == to_multiset(
        pages_df, "page_id", "url", "scored_url"
    )
    assert to_multiset(classified_df, "verdict", "score", "block_probability") == {
        ("allow", 0.0, 0.5): 4
    }


def test_empty_table(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).collect() == []
