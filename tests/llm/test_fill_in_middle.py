"""Rearranged texts against a version written with plain strings, and back to the exact text."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from kindred.llm import fill_in_middle as fim
from tests.llm.rows import SCHEMA, documents

ROWS = documents(3) + [(None, "no id é", "en", "a", 3, "own"), (7001, "a<S", "en", "a", 3, "own"), (7002, "x <M> y", "en", "a", 3, "own"),
                       (7003, "one two", "en", "a", 3, "own"), (7003, "one two", "en", "a", 3, "own")]


def plain(key, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_rearranged_texts_equal_the_plain_version_and_are_restored(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("output", F.lit("clashes")).repartition(3)
    rows = fim.restored(fim.fill_in_middle(docs)).collect()
    expected = [(i, *plain(i, t), t or "") for i, t, *_ in ROWS]
    order = lambda r: (r[0] is None, r[0], str(r))
    assert sorted(map(tuple, rows), key=order) == sorted(expected, key=order)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_pair_of_cuts_is_undone(form):
    text = "<Sé<P S> <<M".encode()  # pieces of sentinels at the cuts must not be taken for sentinels
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            assert fim.restore(fim.rearrange(text, a, b, form), form) == text


def test_empty_table(spark):
    assert fim.restored(fim.fill_in_middle(spark.createDataFrame([], SCHEMA))).collect() == []
