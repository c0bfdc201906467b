"""Removing repeated and nearly repeated lines."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from riskloom.llm.lines import FuzzyLineDedup, _stock_bitmap
from riskloom.llm.shuffles import get_shuffle_partitions
from riskloom.session import setting
from riskloom.sources.storage import materialize
from tests.llm.samples import (
    replace_word,
    make_edge_case_rows,
    generate_text,
    uses_python_workers,
    reference_connected_components,
)
from tests.support import assert_same_rows, get_physical_plan


def word_edit_distance(one, other) -> int:
    costs = list(range(len(other) + 1))
    for token in one:
        above, costs = costs, [costs[0] + 1]
        for at, against in enumerate(other):
            costs.append(
                min(above[at] + (token != against), above[at + 1] + 1, costs[at] + 1)
            )
    return costs[-1]


def brute_force(rows, method: FuzzyLineDedup) -> list[tuple]:
    lines = {
        (doc_id, number, line): re.findall(r"[^\W_]+", line.lower())
        for doc_id, text in rows
        for number, line in enumerate(text.split("\n"))
    }
    share = 1 - Fraction(str(method.min_similarity))

    def linked(a, b) -> bool:
        return word_edit_distance(lines[a], lines[b]) <= share * max(
            len(lines[a]), len(lines[b])
        )

    pairs = combinations([place for place in lines if lines[place]], 2)
    kept = sorted(
        set(
            reference_connected_components(
                lines, [p for p in pairs if linked(*p)]
            ).values()
        )
    )
    return [
        (n, "\n".join(line for doc_id, _, line in kept if doc_id == n)) for n, _ in rows
    ]


@pytest.fixture
def stored(monkeypatch):
    """Each intermediate table that is written, with its number of rows."""
    tables = []

    def recording(df):
        table = materialize(df)
        tables.append((table, table.count()))
        return table

    monkeypatch.setattr("riskloom.llm.shuffles.materialize", recording)
    return tables


def test_unrelated_lines_of_common_words_are_not_stored_as_pairs(corpus, stored):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(300)]
    rows = [(n, " ".join(rng.choices(vocabulary, k=400))) for n in range(200)]
    report = FuzzyLineDedup().report(
        corpus([*rows, (200, replace_word(rows[0][1], 7, "changed"))])
    )
    assert_same_rows(report.filter("n_removed > 0").select("doc_id"), [(200,)])
    assert max(size for _, size in stored) <= 2 * len(rows)


def test_lines_that_share_runs_by_chance_are_not_stored_per_bucket(
    corpus, stored, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.lines._LEAST_PART_WORDS", 20_000, raising=False)
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(120)]
    rows = [(n, " ".join(rng.choices(vocabulary, k=30))) for n in range(2000)]
    report = FuzzyLineDedup().report(
        corpus([*rows, (2000, replace_word(rows[0][1], 7, "changed"))])
    )
    assert_same_rows(report.filter("n_removed > 0").select("doc_id"), [(2000,)])
    assert max(size for table, size in stored if "bucket" in table.columns) < 50


def test_lines_that_open_with_one_passage_are_not_stored_as_pairs(corpus, stored):
    rng = random.Random(6)
    passage = generate_text(30, 0)
    endings = generate_text(16, 1).split()
    rows = [(n, " ".join([passage, *rng.sample(endings, k=16)])) for n in range(150)]
    method = FuzzyLineDedup(stripe_size=16)
    report = method.report(corpus(rows))
    assert_same_rows(report.select("doc_id", "text"), brute_force(rows, method))
    assert max(size for table, size in stored if "a" in table.columns) <= 20 * len(rows)


def test_many_close_lines_are_compared_before_the_search_ends(
    corpus, stored, monkeypatch
):
    limits = {
        "_LEAST_PART_WORDS": 1_000,
        "_LEAST_SLICE_ROWS": 500,
        "_WAITING_SLICES": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"riskloom.llm.lines.{name}", value, raising=False)
    rng = random.Random(7)
    passage = generate_text(330, 0).split()
    starts = rng.sample(range(300), 150)
    rows = [(n, " ".join(passage[at : at + 25])) for n, at in enumerate(starts)]
    method = FuzzyLineDedup()
    report = method.report(corpus(rows))
    assert_same_rows(report.select("doc_id", "text"), brute_force(rows, method))
    # A line of 25 words has 16 buckets, and their hashes deal them to four parts of unequal size.
    assert (
        max(size for table, size in stored if "bucket" in table.columns)
        <= 16 * len(rows) // 3
    )
    spelling = [
        at for at, (table, _) in enumerate(stored) if "spelling" in table.columns
    ]
    assert any("leader" in table.columns for table, _ in stored[spelling[0] :])


def test_more_words_are_sorted_by_more_tasks(corpus, monkeypatch):
    tasks = []

    def recording(df):
        if "buckets" in df.columns:
            tasks.append(get_shuffle_partitions(df))
        return materialize(df)

    monkeypatch.setattr("riskloom.llm.shuffles.materialize", recording)
    monkeypatch.setattr("riskloom.llm.lines._TASK_WORDS", 2_000, raising=False)
    docs = corpus([(n, generate_text(10, n)) for n in range(2000)])
    before = get_shuffle_partitions(docs)
    assert FuzzyLineDedup().report(docs).filter("n_removed > 0").isEmpty()
    assert tasks[0] >= 2 * before and get_shuffle_partitions(docs) == before


def test_runs_and_sketches_come_from_compiled_code(spark, corpus, monkeypatch, capsys):
    plans = {}

    def recording(df):
        for mode in ["simple", "codegen"] if "buckets" in df.columns else []:
            with setting(spark, "spark.sql.adaptive.enabled", "false"):
                df.select("*").explain(mode)
            plans[mode] = capsys.readouterr().out
        return materialize(df)

    monkeypatch.setattr("riskloom.llm.shuffles.materialize", recording)
    lines = [generate_text(n_words, n_words) for n_words in range(1, 21)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(f"added {line}" for line in lines))]
    method = FuzzyLineDedup()
    report = method.report(corpus(rows))
    assert_same_rows(report.select("doc_id", "text"), brute_force(rows, method))
    # The one loop that Spark still interprets hashes the words.
    assert plans["simple"].count("lambdafunction") == 1
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plans["codegen"]))) < 8_000
    )


def test_runs_are_computed_once_and_gathered_by_one_key(corpus, monkeypatch):
    plans = {}

    def polling(runs):
        plans["poll"] = get_physical_plan(runs)
        return _stock_bitmap(runs)

    def recording(df):
        if "buckets" in df.columns:
            plans["lines"] = get_physical_plan(df)
        return materialize(df)

    monkeypatch.setattr("riskloom.llm.lines._stock_bitmap", polling)
    monkeypatch.setattr("riskloom.llm.shuffles.materialize", recording)
    line = generate_text(20, 0)
    rows = [
        (1, f"---\nshort\n{line}"),
        (2, f"{replace_word(line, 13, 'changed')}\nown\nshort"),
    ]
    report = FuzzyLineDedup().report(corpus(rows))
    assert_same_rows(report, [(1, 3, 0, rows[0][1]), (2, 3, 2, "own")])
    filters = re.findall(r"\bFilter\b", plans["poll"])
    keys = re.findall(r"ObjectHashAggregate\(keys=\[(.*?)\]", plans["lines"])
    assert (filters, {len(key.split(",")) for key in keys}) == ([], {1})


def test_lines_around_one_quotation_equal_brute_force_in_batches(corpus, monkeypatch):
    monkeypatch.setattr("riskloom.llm.lines._LEAST_BATCH_WORDS", 1)
    rng = random.Random(4)
    quotation = generate_text(60, 0).split()
    rows = []
    for n in range(1, 121):
        start = rng.randrange(35)
        rows.append(
            (
                n,
                " ".join(
                    [
                        *quotation[start : start + 25],
                        generate_text(rng.randint(3, 9), n),
                    ]
                ),
            )
        )
    method = FuzzyLineDedup(stripe_size=4)
    report = method.report(corpus(rows))
    assert_same_rows(report.select("doc_id", "text"), brute_force(rows, method))


def test_drifting_and_crowded_lines_equal_brute_force(corpus):
    rng, lines = random.Random(1), []
    for family in range(12):
        line = generate_text(rng.choice([10, 25, 40]), family)
        for step in range(14):
            lines += [line, " ".join(rng.sample(line.split(), k=line.count(" ") + 1))]
            line = replace_word(line, rng.randrange(10), f"new{step}")
    lines += [f"{generate_text(30, 99)} number {n}" for n in range(80)]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]

    method = FuzzyLineDedup(stripe_size=4)
    report = method.report(corpus(rows))
    assert_same_rows(report.select("doc_id", "text"), brute_force(rows, method))
    assert sum(row.n_removed for row in report.collect()) > 120
    assert not uses_python_workers(report)


def test_every_line_within_the_allowed_edits_goes_and_none_beyond(corpus):
    lines, within, beyond = [], [], []
    for seed in range(400):
        tokens = generate_text(5 + seed % 97, seed).split()
        edited, allowed = [[token] for token in tokens], len(tokens) // 5
        for at in range(seed % 5, 5 * allowed, 5):
            edited[at] = [[f"new{at}"], [], [tokens[at], f"new{at}"]][seed % 3]
        lines.append(" ".join(tokens))
        within.append(" ".join(token for run in edited for token in run))
        within.append(re.sub(r"(\S+ ){4}", r"\g<0>added ", lines[-1] + " "))
        beyond.append(
            " ".join(["other"] * (2 * allowed + 1) + tokens[2 * allowed + 1 :])
        )
    docs = corpus(
        [(n, "\n".join(part)) for n, part in enumerate([lines, within, beyond])]
    )
    report = FuzzyLineDedup().report(docs)
    assert_same_rows(
        report.select("doc_id", "n_removed"), [(0, 0), (1, len(within)), (2, 0)]
    )


@pytest.mark.parametrize("min_similarity, n_words", [(0.8, 4), (0.5, 25), (0.3, 150)])
def test_short_lines_of_few_words_equal_brute_force(corpus, min_similarity, n_words):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(n_words)]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(1, 11)))) for n in range(250)
    ]
    method = FuzzyLineDedup(min_similarity)
    report = method.report(corpus(rows))
    assert_same_rows(report.select("doc_id", "text"), brute_force(rows, method))


def test_odd_rows_keep_their_lines_and_a_long_near_copy_goes(corpus):
    long_copy = replace_word(make_edge_case_rows()[-2][1], 30_000, "changed")
    rows = [
        (1, "Accept ALL cookies!\n\n---\n\n---"),
        (2, "own\naccept, all  cookies\n---\nOwn."),
    ]
    report = FuzzyLineDedup().report(
        corpus([*rows, (3, long_copy), *make_edge_case_rows()])
    )
    unchanged = [
        (row[0], (row[1] or "").count("\n") + 1, 0, row[1])
        for row in make_edge_case_rows()
    ]
    changed = [(1, 5, 0, rows[0][1]), (2, 4, 2, "own\n---"), (3, 1, 1, "")]
    assert_same_rows(report, changed + unchanged)


def test_a_line_of_very_many_distinct_words_is_linked_to_its_copy_with_one_more(corpus):
    line = " ".join(f"w{n}" for n in range(32_767))
    report = FuzzyLineDedup().report(corpus([(1, line), (2, f"{line} more")]))
    assert_same_rows(report.select("doc_id", "n_removed"), [(1, 0), (2, 1)])


def test_rows_keep_their_columns_and_emptied_ones_go(corpus):
    many = generate_text(50_000, 1).replace(" ", " {}\n").format(*range(50_000))
    rows = [
        (1, "a b\nc d"),
        (2, "c d\n\na b"),
        (3, "e f\na b"),
        (4, None),
        (5, "***"),
        (6, many),
    ]
    docs = corpus(rows)
    kept = FuzzyLineDedup().deduplicate(docs)
    assert kept.columns == docs.columns
    expected = [(1, "a b\nc d"), (3, "e f"), (4, None), (5, "***"), (6, many)]
    assert_same_rows(
        kept.select("doc_id", "text", "kept"), [(*row, "kept") for row in expected]
    )
