"""Name suggestions against the edit distance to every master name."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from remitlake.operators.suggestions import suggest_names
from remitlake.plans.payments import name_suggestions


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def nearest(name, masters, most=2):
    found = min(((distance(lower(name), lower(m)), m.encode(), m) for m in masters), default=(most + 1,))
    return (found[2], found[0]) if found[0] <= most else (None, None)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_suggestions_are_the_nearest_master_names(spark, request, which):
    folder = request.getfixturevalue(which)

    def rows(table, *columns):
        return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).distinct().collect()

    masters = {"type": {r[0] for r in rows("tran_types", "type_name") if r[0]}, "bank": {r[0] for r in rows("banks", "bank_name") if r[0]}}
    used = Counter(("type", r[1]) for r in rows("payment_requests", "request_id", "tran_type"))
    used.update(("bank", r[1]) for r in rows("payment_requests", "request_id", "to_bank") + rows("payments", "tran_id", "tran_to_bank"))
    expected = {(k, n): (c, *nearest(n, masters[k])) for (k, n), c in used.items() if n and n not in masters[k]}
    found = {(r.kind, r.name): (r.use_count, r.suggested_name, r.edits) for r in name_suggestions(spark, folder).collect()}
    assert found == expected and any(e[2] for e in expected.values())


def test_short_odd_and_equally_near_names(spark):
    masters = ["ab", "AC", "é", "b" * 40, "", None]
    names = ["a", "b", "AB", "x", "É", "", None, "\U0001f600", "b" * 42, "b" * 43, "cab", "ba"]
    used = spark.createDataFrame([("k", n, 1) for n in names], "kind string, name string, use_count long")
    master = spark.createDataFrame([("k", m) for m in masters] + [("other", "x")], "kind string, name string")
    found = {r.name: (r.suggested_name, r.edits) for r in suggest_names(used, master).collect()}
    assert found == {n: nearest(n, [m for m in masters if m]) for n in names if n}
    assert suggest_names(used, master.limit(0)).where("suggested_name is null").count() == 10
