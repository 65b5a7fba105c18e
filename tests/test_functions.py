"""Column functions and the jobs without exact SQL: laws, answers computed in Python, error bounds."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.jsonprops import is_json_object, props_valid, top_level_entries
from quarry.functions.text import clean_title, lower_code, nfkc, space_word_count, words
from quarry.plans import catalogue, events
from quarry.streaming.sessions import merge_sessions
from tests.conftest import duck_views

# Made-up titles exercising accents (composed and decomposed), no-break and full-width text.
TITLES = ["  Café  Crème\t\tBrand ", "ＡＢＣ Tool Kit", "ALL CAPS", "", "　x　", None]


def test_clean_title_laws(spark):
    df = spark.createDataFrame([(t,) for t in TITLES], "title string")
    rows = df.select(clean_title("title").alias("c")).select("c", clean_title("c").alias("cc"),
                                                             space_word_count("c").alias("n")).collect()
    for r, t in zip(rows, TITLES):
        if t is None:
            assert r.c is None
            continue
        assert "  " not in r.c and r.c == r.cc and r.c == r.c.strip()
        assert r.c == " ".join(t.lower().split())
        assert r.n == (len(r.c.split(" ")) if r.c else 0)


def test_nfkc_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TITLES], "title string")
    got = [r.n for r in df.select(nfkc("title").alias("n")).collect()]
    assert got == [unicodedata.normalize("NFKC", t) if t is not None else None for t in TITLES]


def test_product_title_nfkc_is_idempotent(spark, data_dir):
    df = catalogue.product_title_nfkc(spark, f"{data_dir}/odd")
    rows = df.select("title_nfkc", nfkc("title_nfkc").alias("again")).collect()
    assert rows and all(r.title_nfkc == r.again for r in rows)


def test_lower_code_trims_spaces_and_tabs(spark):
    df = spark.createDataFrame([(" View\t",), ("CLICK",), (None,), ("\tsearch ",)], "t string")
    assert [r.n for r in df.select(lower_code("t").alias("n")).collect()] == ["view", "click", None, "search"]


# Made-up property texts: valid objects, nesting, arrays, truncation and non-objects.
PROPS = ['{"a": 1, "B": "x", "n": null, "o": {"k": [1, 2]}, "t": true}', "{}", '{"a": 1',
         "[1, 2]", "5", "not json", None, "{'a': 1}"]


def test_json_object_validity(spark):
    df = spark.createDataFrame([(p,) for p in PROPS], "p string")
    rows = df.select(is_json_object("p").alias("obj"), props_valid("p").alias("ok")).collect()
    assert [r.obj for r in rows] == [True, True, False, False, False, False, False, False]
    assert [r.ok for r in rows] == [True, True, False, False, False, False, True, False]


def test_top_level_entries_render_values_as_text(spark):
    df = spark.createDataFrame([(PROPS[0],)], "p string")
    m = df.select(top_level_entries("p").alias("m")).first().m
    assert m == {"a": "1", "B": "x", "n": None, "o": '{"k":[1,2]}', "t": "true"}


def test_top_level_entries_keep_numbers_as_written(spark):
    text = '{"f": 1.50, "e": 1e5, "s": "7.10 \\" 1.0", "o": {"x": [2.10, -3]}, "m": "a\ue000b", "a": 1, "a": 2, "k1": 0}'
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(top_level_entries("p").alias("m")).first().m == {
        "f": "1.50", "e": "1e5", "s": '7.10 " 1.0', "o": '{"x":[2.10,-3]}', "m": "a\ue000b", "a": "2", "k1": "0"}


def test_text_after_an_object_is_not_valid(spark):
    bad = ['{"a":1} x', '{"a":1}}', '{"a":1}]', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '', '[]', '{"a":1', '{"a":1},',
           '{1: 2}', '{"a": 01}', '{"a": 1.}', '{"a": .5}', '{"a": 1e}', '{"a": -}', '{"a": 1 2}', '{"a": 1, 2}', '{"a": [1 2]}']
    df = spark.createDataFrame([(t,) for t in bad], "p string")
    for r in df.select(is_json_object("p").alias("ok"), top_level_entries("p").alias("m"), props_valid("p").alias("valid")).collect():
        assert (r.ok, r.m, r.valid) == (False, None, False)


def test_description_chunks_rejoin_to_all_words(spark, data_dir):
    folder = f"{data_dir}/odd"
    chunks = catalogue.product_description_chunks(spark, folder)
    joined = (chunks.groupBy("product_id")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk_no", "chunk_text"))),
                                            lambda s: s["chunk_text"]), " ").alias("all"),
                   F.max("n_words").alias("mx"), F.count("*").alias("n")))
    src = spark.read.parquet(f"{folder}/products.parquet").select("product_id", words("description").alias("w"))
    rows = joined.join(src, "product_id").collect()
    assert rows
    for r in rows:
        assert r.all == " ".join(r.w) and r.mx <= 50 and r.n == math.ceil(len(r.w) / 50)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_ten_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {r.event_type: r.n_users for r in events.distinct_users_by_event_type(spark, folder).collect()}
    approx = {r.event_type: r.n_users_approx for r in events.approx_distinct_users_by_type(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == 0 if n == 0 else abs(approx[k] - n) <= 0.1 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duck_views(folder)
    vals = con.sql("""SELECT lower(trim(event_type, ' ' || chr(9))) AS t, list(value ORDER BY value) AS v
                      FROM (SELECT DISTINCT event_id, event_type, value FROM web_events WHERE value IS NOT NULL)
                      GROUP BY 1""").fetchall()
    exact = {t: np.array(v) for t, v in vals}
    got = events.approx_event_value_quantiles(spark, folder).collect()
    assert {r.event_type for r in got} == set(exact)
    for r in got:
        v = exact[r.event_type]
        n = len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            assert x in v and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_merge_sessions_matches_brute_force():
    rng = np.random.default_rng(3)
    t = np.sort(rng.integers(0, 10_000, size=200))
    gap = 300
    s, l, c = merge_sessions(t.copy(), t.copy(), np.ones(len(t), dtype=np.int64), gap)
    want, start, last, n = [], t[0], t[0], 1
    for x in t[1:]:
        if x - last >= gap:
            want.append((start, last, n))
            start, n = x, 0
        last, n = x, n + 1
    want.append((start, last, n))
    assert list(zip(s.tolist(), l.tolist(), c.tolist())) == [tuple(map(int, w)) for w in want]


def test_email_and_words_use_unicode_white_space(spark):
    from quarry.functions.text import lower_email
    # Made-up addresses and text for the test.
    rows = [("  Ann.Lee@Example.COM ",), ("\tbo@x.org",), (None,)]
    df = spark.createDataFrame(rows, "e string")
    assert [r.n for r in df.select(lower_email("e").alias("n")).collect()] == ["ann.lee@example.com", "bo@x.org", None]
    texts = spark.createDataFrame([("a b　 c\td  ",), ("   ",), ("",)], "t string")
    assert [r.w for r in texts.select(words("t").alias("w")).collect()] == [["a", "b", "c", "d"], [], []]
