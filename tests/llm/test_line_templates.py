import math
import random
import re
from collections import Counter, defaultdict

import pytest

from logweir.llm import line_templates
from logweir.llm.line_templates import drop_recurring_lines
from tests.llm.support import (
    collect_by_doc_id,
    collect_dicts,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)


def find_template_lines_brute_force(
    rows: list[tuple[int, str]],
) -> dict[int, list[int]]:
    keys_by_line = {}
    for doc_id, text in rows:
        for line_number, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search("[0-9]", word) else word for word in line.split()
            ]
            if tokens := (line.split() if set(masked) == {"<*>"} else masked):
                keys_by_line[doc_id, line_number] = [
                    (len(tokens), *tokens[:2], *indexed_token)
                    for indexed_token in enumerate(tokens)
                ]
    support = Counter(key for token_keys in keys_by_line.values() for key in token_keys)
    lines_by_template = defaultdict(list)
    for line_id, token_keys in keys_by_line.items():
        min_support = sorted(map(support.get, token_keys))[
            -math.ceil(len(token_keys) * 0.7)
        ]
        lines_by_template[
            tuple(key for key in token_keys if support[key] >= min_support)
        ].append(line_id)
    dropped = {doc_id: [] for doc_id, _ in rows}
    for line_ids in lines_by_template.values():
        if len(doc_ids := {doc_id for doc_id, _ in line_ids}) >= 2:
            for doc_id, line_number in line_ids:
                dropped[doc_id] += [line_number] * (doc_id != min(doc_ids))
    return {doc_id: sorted(line_numbers) for doc_id, line_numbers in dropped.items()}


def make_random_documents() -> list[tuple[int, str]]:
    rng = random.Random(0)
    words = ["a", "b", "c", "d", "n1", "22"]
    return [
        (
            n,
            "\n".join(
                " ".join(rng.choices(words, k=rng.randint(0, 8))) for _ in range(8)
            ),
        )
        for n in range(250)
    ]


def test_templates_treat_variable_fields_as_wildcards(spark):
    fields = [
        ("ann", "news", 3),
        ("bob", "sport", 12),
        ("cy", "news", 7),
        ("di", "arts", 30),
    ]
    footers = [
        f"Posted by {name} in the {topic} section on {day} May"
        for name, topic, day in fields
    ]
    rows = [
        (n, f"{generate_text(n)}\n\n{footer}\n{n} {n + 1}.5\n" + "Seen twice" * (n < 2))
        for n, footer in enumerate(footers)
    ]
    expected = {
        n: text.replace(footers[n] + "\n", "").replace("\nSeen twice", "")
        for n, text in rows
    }
    assert collect_by_doc_id(
        drop_recurring_lines(create_documents_df(spark, rows)), "text"
    ) == expected | {0: rows[0][1]}
    assert (
        collect_by_doc_id(
            drop_recurring_lines(create_documents_df(spark, rows), keep_first=False),
            "text",
        )
        == expected
    )


@pytest.mark.parametrize("n_words", [3, 86])
def test_line_shared_by_two_documents_is_kept_only_in_first(spark, n_words):
    shared_line = " ".join(generate_text(9, n_words).split())
    rows = [
        (1, f"{generate_text(1)}\n{shared_line}"),
        (2, f"{shared_line}\n{generate_text(2)}"),
        (3, f"{generate_text(3)}\n{generate_text(3)}"),
    ]
    assert collect_by_doc_id(
        drop_recurring_lines(create_documents_df(spark, rows)), "text"
    ) == dict(rows) | {2: generate_text(2)}


def test_matches_brute_force_when_leaves_span_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert collect_by_doc_id(
            drop_recurring_lines(create_documents_df(spark, make_random_documents())),
            "dropped_lines",
        ) == find_template_lines_brute_force(make_random_documents())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("everything_is_large")
def test_matches_brute_force_with_large_leaves(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "LEAF_LINES", 8)
    assert collect_by_doc_id(
        drop_recurring_lines(create_documents_df(spark, make_random_documents())),
        "dropped_lines",
    ) == find_template_lines_brute_force(make_random_documents())


def test_handles_edge_case_rows(spark):
    long_line = generate_text(0, 250_000)
    many_lines = "menu\n" * 100_000 + "end"
    cases = [
        (1, "menu", "menu"),
        (2, "menu\nown", "own"),
        (2, "menu\nown", "own"),
        (2, "own\nmenu", "own"),
        (None, "menu", "menu"),
        (3, None, None),
        (4, "", ""),
        (5, " \n\t\n", " \n\t\n"),
        (6, "menu", ""),
        (7, long_line, long_line),
        (8, many_lines, "end"),
    ]
    documents = add_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "dropped_lines",
        "template",
    )
    result = collect_dicts(drop_recurring_lines(documents))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        (n, expected) for n, _, expected in cases
    )
    assert preserves_conflicting_columns(result)
    assert drop_recurring_lines(create_documents_df(spark, [])).collect() == []
