"""Tests for URL rules, lexical features and the boosted-tree model. All URLs are synthetic."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import rows, sample_data
from tillworks.llm.queries import SITE_RULES, url_verdicts
from tillworks.llm.urls import (
    UrlRule,
    apply_rules,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tillworks.operators.frames import small_frame

RULE_CASES = [
    (
        "http://WWW.Example.com/en/1?a#b",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, None),
    ("x://net/es/a://b\n", "net", "/es/a://b\n", "net/es/", "block"),
    ("http://É.telecom/", "É.telecom", "/", None, None),
    ("example.com/en/", "", "", None, None),
    (None, "", "", None, None),
]


def create_labelled_urls_df(spark, labelled_urls):
    return small_frame(spark, labelled_urls, "url string, verdict string")


def generate_urls(rng, count):
    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    for _ in range(count):
        path = f"{random_string('aeinrst', 4, 12)}/{rng.randrange(3000)}"
        allowed_host = random_string("aeinrst", 4, 14)
        yield f"https://{allowed_host}.{rng.choice(['test', 'example'])}/{path}", "allow"
        blocked_host = random_string(string.ascii_lowercase + string.digits, 5, 16)
        query = "&".join(["id=7"] * rng.randrange(4))
        yield f"https://{blocked_host}.{rng.choice(['test', 'invalid'])}/{path}?{query}", "block"


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = small_frame(spark, [case[:1] for case in RULE_CASES], "url string")
    assert rows(apply_rules(pages_df, SITE_RULES)) == RULE_CASES
    tied_rules = [UrlRule("block", "com"), UrlRule("allow", "com")]
    assert apply_rules(pages_df, tied_rules).first().verdict == "block"


def test_lexical_features(spark):
    page_df = small_frame(spark, [("h://a-1.bb/x/y.htm?p=1&q#r&s",)], "url string")
    features = page_df.withColumns(lexical_features()).first()
    assert (features.host_depth, features.path_depth, features.parameters) == (2, 2, 2)
    assert (features.extension_length, features.digit_ratio) == (3, 2 / 28)
    assert features.host_entropy == pytest.approx(2.2516, abs=1e-4)


def test_holdout_accuracy_and_edge_cases(spark):
    rng = random.Random(8)
    training_rows = [*generate_urls(rng, 600), (None, "block"), ("x", None)]
    model = train_url_model(
        create_labelled_urls_df(spark, training_rows), max_examples=1000, n_trees=8
    )
    holdout_df = create_labelled_urls_df(
        spark, generate_urls(rng, 300)
    ).withColumnRenamed("verdict", "label")
    assert (
        classify_urls(holdout_df, [], model).where("verdict = label").count()
        >= 0.93 * 600
    )

    edge_cases = [
        (None, None),
        ("", None),
        *[("http://a.test/" + "x1/" * 200_000, None)] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_labelled_urls_df(spark, edge_cases)
    ).withColumn("features", lit(1))
    result = classify_urls(pages_df, SITE_RULES, model).orderBy("url").collect()
    assert result[0].block_score == result[1].block_score and result[2] == result[3]
    assert_conflicting_columns_preserved(result)
    assert classify_urls(
        create_labelled_urls_df(spark, []), SITE_RULES, model
    ).isEmpty()


@pytest.mark.parametrize(
    ("given", "verdict"), [([], "allow"), ([("a://b/", "block")], "block")]
)
def test_empty_or_single_class_training_data(spark, given, verdict):
    model = train_url_model(create_labelled_urls_df(spark, given))
    assert (
        classify_urls(create_labelled_urls_df(spark, [("c://d/", None)]), [], model)
        .first()
        .verdict
        == verdict
    )


def test_all_sample_pages_are_classified_and_rules_override_model(spark):
    result = url_verdicts(spark, sample_data("sf0.01")).collect()
    verdicts_by_rule = {rule.name: [rule.verdict] for rule in SITE_RULES} | {
        None: ["allow", "block"]
    }
    assert len(result) == len(read_sample_table("pages"))
    assert all(row.verdict in verdicts_by_rule[row.rule] for row in result)
