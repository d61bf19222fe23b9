"""Runs of repeated words against a search over all periods."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import periodic_runs


def plain_runs(words, least=12):
    best = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                end = i + q
                if end - start >= max(least, 2 * q):
                    best.setdefault((start, end), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in best.items())


def plain_collapse(words, runs):
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(texts):
    for text, found in zip(texts, periodic_runs.find_runs(texts)):
        assert [tuple(r) for r in found.tolist()] == sorted(plain_runs((text or "").split()), key=lambda r: (r[0], r[2]))


pieces = st.lists(st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 12)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=4))
def test_runs_match_a_search_over_all_periods(texts):
    check([" ".join("".join(part * times for part, times in text)) for text in texts])


def test_runs_of_long_and_nested_repeats():
    rng = np.random.default_rng(2)
    noise = [f"w{k}" for k in rng.integers(0, 300, 700)]
    inner = (["a", "b"] * 20 + ["c"]) * 5
    check([" ".join(noise + inner + noise), " ".join(noise[:90] * 4), " ".join(["x"] * 999), " ".join(["a"] * 50 + ["b"] + ["a"] * 50),
           " ".join((["a", "b"] * 30 + ["a"]) * 3), None, "", " \t\n", "one"])


def test_long_constant_text_takes_linear_work():
    runs = periodic_runs.find_runs(["x " * 300_000 + "y " + "x " * 300_000])[0]
    assert [tuple(r) for r in runs.tolist()] == [(0, 300_000, 1), (300_001, 300_000, 1)]


def test_documents_are_collapsed(spark):
    words = [f"w{k}" for k in range(40)]
    rows = [(1, None), (2, ""), (3, "a  B\tb"), (4, " ".join(words * 3)), (4, "no no " * 9), (None, "é 🙂 " * 6 + "end")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, starts string")
    found = sorted(map(tuple, periodic_runs.collapse_runs(df).collect()), key=str)
    expected = []
    for key, text in rows:
        runs = plain_runs((text or "").split())
        columns = [list(c) for c in zip(*runs)] or [[], [], []]
        expected.append((key, *columns, plain_collapse((text or "").split(), runs)))
    assert found == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(df.where("false")).count() == 0
