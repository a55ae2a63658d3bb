"""Embedding operators and fill-in-middle texts against plain versions, on rows made up for these tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstrata.llm.characteristic_polynomial import (
    coefficient_bits, combine_residues, nth_root, null_vector, polynomial_modulo, primes_below, roots_above)
from orderstrata.llm.embedding_duplicates import embedding_duplicates
from orderstrata.llm.fill_in_middle import RankIndex, fill_in_middle, restored_text
from orderstrata.llm.whitening import whiten_embeddings

VECTORS = "vec_id long, label int, embedding array<float>, component int, n long"  # the last two clash with results


def near(rng, x, cosine):
    y = rng.normal(size=len(x))
    y -= (x @ y) * x / (x @ x)
    return cosine * x / np.linalg.norm(x) + np.sqrt(1 - cosine ** 2) * y / np.linalg.norm(y)


def linked(rows, cosine):
    """Links and components from all cosines."""
    group, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}
    for k, (i, label, x) in enumerate(rows):
        for j, other, y in rows[:k]:
            if label == other and x @ y >= cosine * np.linalg.norm(x) * np.linalg.norm(y):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = {n: low if g == high else g for n, g in group.items()}
    return links, group


def test_embedding_links_match_all_cosines(spark):
    rng, rows = np.random.default_rng(6), []
    for k in range(300):
        x = rng.normal(size=32) * 10.0 ** rng.integers(-3, 3)
        if k % 3 == 1:
            x = near(rng, rows[-1][2], rng.choice([0.9, 0.98, 0.995]))
        if k % 10 == 4:
            x = rows[-1][2]
        rows.append((k, int(k // 3 % 4 == 0), x.astype(np.float32).astype(float)))
    odd = [(900, 0, None), (901, 0, []), (902, 0, [0.0] * 32), (903, 0, [float("nan")] + [1.0] * 31), (904, None, rows[0][2].tolist()),
           (905, 0, [None] + [1.0] * 31), (906, 0, [1.0, 2.0]), (None, 0, [1.0] * 32)]
    table = spark.createDataFrame([(i, label, None if v is None else list(map(float, v)) if None not in list(v) else v, 1, 1)
                                   for i, label, v in [*rows, *odd]], VECTORS).repartition(3)
    found = {r["vec_id"]: r for r in embedding_duplicates(table).collect()}
    links, group = linked(rows, 0.93)
    assert {i: found[i]["n_links"] for i in links} == links
    assert {i: found[i]["component_id"] for i in links} == group
    assert len(found) == 307 and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 907))


def test_large_groups_and_close_calls(spark, monkeypatch):
    monkeypatch.setattr("orderstrata.llm.embedding_duplicates.PART", 16)  # projections with more members are cut
    rng = np.random.default_rng(9)
    centre = rng.normal(size=16)
    # These pairs lie within a rounding error of the threshold on either side.
    rows = [(k, 1, near(rng, centre, 0.9995)) for k in range(100)] + [
        (100 + k, 2 + k // 2, centre if k % 2 else near(rng, centre, 0.93 + (0.004 if k % 4 else -0.004))) for k in range(40)]
    table = spark.createDataFrame([(i, label, list(map(float, v))) for i, label, v in rows], "vec_id long, label int, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_duplicates(table.unionAll(table.filter("vec_id = 5"))).collect()}
    links, group = linked(rows, 0.93)
    assert all(found[i] == (links[i] + 1, 0) for i in range(100))  # row 5 stands there twice
    assert all(found[i][0] <= links[i] for i in range(100, 140))
    assert sum(found[i][0] for i in range(100, 140)) >= 0.9 * sum(links[i] for i in range(100, 140))


def test_whitening_matches_a_plain_version(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 9)) @ rng.normal(size=(9, 9))
    x[:, 8] = 0.5  # a constant entry has no component
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(300, x[0].tolist()), (None, x[1].tolist())]
    odd = [(400, None), (401, []), (402, [1.0]), (403, [float("inf")] * 9), (404, [None] * 9), (405, [1e300] * 9)]
    found = whiten_embeddings(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))).toPandas()
    assert len(found) == 202 * 8 and set(found["n"]) == {200}
    whole = np.floor(64 * x)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    plain = np.abs((whole - whole.mean(axis=0)) @ axes / np.sqrt(np.maximum(values, 1e-9)))[:, :0:-1]
    own = found[found["vec_id"] < 200].sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(own["whitened"].to_numpy().reshape(200, 8)), plain, atol=1e-9)
    assert np.allclose(own["explained"][:8], values[:0:-1] / values.sum()) and own["identity_error"].max() < 1e-9
    away = ((200 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(v) for v in own["deviation"][::8]] == away.astype(int).tolist()


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_polynomials_roots_and_null_spaces_are_exact():
    turn = np.array([[2, -1, 0, 0], [-1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], object) * 10 ** 12
    primes = primes_below(1 << 31, coefficient_bits(turn))
    polynomial = combine_residues(polynomial_modulo(turn, np.array(primes)), primes)
    big = 10 ** 12
    assert polynomial == [1, -7 * big, 15 * big ** 2, -9 * big ** 3, 0]  # x (x - 1) (x - 3) (x - 3)
    assert [roots_above(polynomial, v) for v in (0, big, 3 * big - 1, 3 * big)] == [3, 2, 2, 0]
    assert [nth_root(polynomial, n, 4) for n in (1, 2, 3)] == [48 * big, 48 * big, 16 * big]
    for seed in (1, 2):
        vector = null_vector((turn - np.diag([3 * big] * 4).astype(object)) << 64, seed)
        assert np.abs(turn.astype(float) @ vector / big - 3 * vector).max() < 1e-14


def test_rank_index_returns_every_offset():
    rng = np.random.default_rng(4)
    for steps in ([0], [0, 9], rng.integers(0, 90, 5000), np.ones(5000, int), rng.choice([1, 70_000], 3000)):
        offsets = np.cumsum(steps)
        index = RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
    assert RankIndex(np.arange(100_000)).segments() == 1


def test_middles_are_cut_between_lines(spark):
    texts = ["a\nb\n\nc", "\n", "é\r\nü\n" * 40, "one line", None, "", "has <S> in it\nx", "\n".join(map(str, range(3000)))] * 6
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "left out", "x")], "doc_id long, text string, form string")
    rows = fill_in_middle(docs).withColumn("back", restored_text()).collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"psm", "spm", "plain"}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digits = hashlib.sha256(f"7:{r['doc_id']}".encode()).hexdigest()
        h = [int(digits[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
        form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        counts = (len(prefix), len(middle))
        if not text or "<S>" in text:
            form, output, counts = "plain", text, (None, None)
        assert (r["n"], r["form"], r["output"], r["back"]) == (len(lines), form, output, text)
        assert (r["prefix_chars"], r["middle_chars"]) == counts
