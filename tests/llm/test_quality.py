import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterspark.llm.decision_lists import Condition, DecisionList, learn_decision_list
from rosterspark.llm.labels import held_out
from rosterspark.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from rosterspark.llm.queries import quality_verdicts
from tests.llm.corpus import assert_no_python, documents, edge_case_documents, prose
from tests.support import assert_same_rows, make_df, get_physical_plan, rows

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def brute_force_rules(records):
    def filter_covered(rule, examples):
        return [
            record
            for record in examples
            if all(condition.holds(record[condition.statistic]) for condition in rule)
        ]

    def count_positives(examples):
        return sum(record["target"] for record in examples)

    def generate_candidates(examples):
        for name, above in itertools.product("abc", (False, True)):
            values = sorted(record[name] for record in examples)
            gains = {}
            for low, high in itertools.pairwise(values):
                covered = filter_covered(
                    [Condition(name, above, (low + high) / 2)], examples
                )
                lift = (
                    max(count_positives(covered), 1)
                    / len(covered)
                    / (count_positives(examples) / len(examples))
                )
                gains[low, high] = count_positives(covered) * math.log2(lift)
            low, high = max(gains, key=gains.get)
            yield (gains[low, high], (high - low) / np.std(values)), Condition(
                name, above, (low + high) / 2
            )

    while 0 < count_positives(records) < len(records):
        prune_set = [
            example
            for label in (False, True)
            for example in [record for record in records if record["target"] == label][
                2::3
            ]
        ]
        grow_set, rule = [record for record in records if record not in prune_set], []
        while count_positives(grow_set) < len(grow_set):
            rule.append(
                max(generate_candidates(grow_set), key=lambda candidate: candidate[0])[
                    1
                ]
            )
            grow_set = filter_covered(rule, grow_set)
        covered_by_prefix = (
            filter_covered(rule[: i + 1], prune_set) for i in range(len(rule))
        )
        precisions = [
            (count_positives(covered) + 1) / (len(covered) + 2)
            for covered in covered_by_prefix
        ]
        covered = filter_covered(rule[: precisions.index(max(precisions)) + 1], records)
        if count_positives(covered) < max(3, 0.9 * len(covered)):
            return
        yield covered
        records = [record for record in records if record not in covered]


@pytest.mark.parametrize("seed", range(5))
def test_rule_coverage_matches_brute_force(seed):
    rng = random.Random(seed)
    records = [{name: rng.random() for name in "abc"} for _ in range(200)]
    for record in records:
        record["target"] = (
            (record["a"] > 0.6 and record["b"] < 0.4)
            or record["c"] > 0.85
            or rng.random() < 0.02
        )
    columns = {
        name: np.array([record[name] for record in records]) for name in records[0]
    }
    target = columns.pop("target")
    expected = list(brute_force_rules(records))
    rules = learn_decision_list(columns, target).rules
    assert len(rules) == len(expected) > 0
    for rule, covered in zip(rules, expected, strict=True):
        assert [
            record
            for record in records
            if all(condition.holds(record[condition.statistic]) for condition in rule)
        ] == covered
        records = [record for record in records if record not in covered]


def test_learns_no_rules_for_documents_rejected_by_base_rules(spark):
    rng = random.Random(3)
    records = [
        (i, prose(rng, 80) if i % 2 else f"{prose(rng, 20)} " * 4) for i in range(60)
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(60)])
    assert learn_quality_rules(documents(spark, records), labels_df) == DecisionList()


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b\n",
        "a\x01 ",
        "1 ",
        "10\t",
        "👩 ",
        "<\r\n",
        "\x0b",
        "\xa0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 4, 5, 12, 80])))
        for _ in range(300)
    ]
    half_repeated = " ".join(["x"] * 25 + list(map(str, range(25))))
    records = [
        *edge_case_documents(),
        *enumerate([*texts, "a a a", "a a a a", half_repeated, f"x {half_repeated}"]),
    ]
    quality_df = evaluate_quality(documents(spark, records), DecisionList())
    assert_same_rows(
        quality_df,
        [
            (
                doc_id,
                *reference_statistics(text),
                not reference_statistics(text)[-1],
                None,
            )
            for doc_id, text in records
        ],
    )


def test_sequential_covering_finds_conjunctions_and_pruning_ignores_noise(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(4000) for name in "abcd"}
    true_labels = ((features["a"] > 0.6) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(4000) < 0.01)
    model = learn_decision_list(
        {name: values[:3000] for name, values in features.items()}, noisy_labels[:3000]
    )
    assert 2 <= len(model.rules) <= 8 and re.search(r"a > 0\.(59|60?)", str(model))

    holdout_rows = list(
        zip(*(values[3000:].tolist() for values in features.values()), strict=True)
    )
    df = make_df(spark, "a double, b double, c double, d double", holdout_rows)
    predictions = [
        rule is not None for (rule,) in rows(df.select(model.first_match(col)))
    ]
    assert (np.array(predictions) == true_labels[3000:]).mean() > 0.98


def test_learned_rules_reject_low_quality_and_keep_clean_documents(spark):
    # Generate synthetic low-quality documents by corrupting clean text.
    rng = random.Random(2)
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " | ")}
    records = [
        (i, corruptions.get(i % 8, str)(prose(rng, rng.randint(60, 300))))
        for i in range(400)
    ]
    df = documents(spark, records)
    labels_df = make_df(spark, LABELS_SCHEMA, [(i, int(i % 8 > 1)) for i in range(200)])
    rules = learn_quality_rules(df, labels_df)
    assert rules == learn_quality_rules(
        documents(spark, records[::-1] + records[:5], 5), labels_df
    )
    assert_same_rows(filter_by_quality(df, rules), df.filter("doc_id % 8 > 1"))


def test_handles_empty_labels_and_empty_input(spark):
    assert (
        learn_quality_rules(
            documents(spark, edge_case_documents()), make_df(spark, LABELS_SCHEMA, [])
        )
        == DecisionList()
    )
    empty_df = documents(spark, [])
    assert (
        evaluate_quality(
            empty_df,
            learn_quality_rules(empty_df, make_df(spark, LABELS_SCHEMA, [(1, 0)])),
        ).collect()
        == []
    )


def test_meets_holdout_accuracy_without_shuffle_or_python_udfs(spark, medium_tables):
    quality_df = quality_verdicts(spark, medium_tables)
    assert_no_python(quality_df)
    assert "Exchange" not in get_physical_plan(quality_df)
    labeled_df = quality_df.join(
        spark.read.parquet(f"{medium_tables}/labels.parquet"), "doc_id"
    )
    is_correct = rows(
        labeled_df.filter(held_out() & ~col("base_failed")).selectExpr(
            "kept = (quality = 1)"
        )
    )
    assert is_correct.count((True,)) >= 0.95 * len(is_correct) > 0
