"""Generic operators on small hand-built tables, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from arthrolink.operators import codes
from arthrolink.operators.codes import normalise_prefixes
from arthrolink.operators.islands import islands, month_segment
from arthrolink.operators.joins import broadcast_if_small, nearest_link, range_join
from arthrolink.operators.topn import first_per_group, number_within_group

D0 = dt.date(2015, 1, 1)


def day(n):
    return None if n is None else D0 + dt.timedelta(days=n)


def test_range_join_matches_all_pairs(spark):
    rng = random.Random(7)
    left = [(i, rng.choice(["a", "b", "c"]), day(rng.choice([None, *range(0, 60)]))) for i in range(80)]
    right = [(j, rng.choice(["a", "b", "d"]), day(rng.choice([None, *range(0, 60)]))) for j in range(120)]
    ldf = spark.createDataFrame(left, "lid int, pid string, ld date")
    rdf = spark.createDataFrame(right, "rid int, pid string, rd date")
    for lo, hi in [(-7, 7), (0, 0), (0, 90), (-30, -1)]:
        got = sorted((r.lid, r.rid) for r in range_join(ldf, rdf, ["pid"], "ld", "rd", lo, hi).collect())
        want = sorted(
            (a[0], b[0]) for a, b in itertools.product(left, right)
            if a[1] == b[1] and a[2] is not None and b[2] is not None and lo <= (b[2] - a[2]).days <= hi
        )
        assert got == want, (lo, hi)


def test_nearest_link_keeps_every_left_row_and_picks_closest(spark):
    left = spark.createDataFrame(
        [(1, "p", day(10)), (2, "p", day(30)), (3, "q", day(5)), (4, None, day(5)), (5, "p", None)],
        "k int, pid string, op date",
    )
    right = spark.createDataFrame(
        [("p", day(8), 100), ("p", day(12), 101), ("p", day(12), 99), ("q", day(20), 102)],
        "pid string, adm date, epikey int",
    )
    out = {r.k: r.epikey for r in nearest_link(left, right, ["k"], ["pid"], "op", "adm", 7, 7, ["epikey"]).collect()}
    # Row 1: day 8 and day 12 are both 2 days away; the lowest epikey among them wins.
    assert out == {1: 99, 2: None, 3: None, 4: None, 5: None}


def test_first_per_group_nulls_last_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", 2, 3), ("a", 2, 2), ("b", None, 5), (None, 1, 9), (None, 0, 8)],
        "g string, rq int, id int",
    )
    got = {r.g: (r.rq, r.id) for r in first_per_group(df, ["g"], ["rq", "id"]).collect()}
    assert got == {"a": (2, 2), "b": (None, 5), None: (0, 8)}


def test_number_within_group_counts_copies(spark):
    rows = [("a", 1)] * 3 + [("a", None), ("a", 0), ("b", 5)]
    df = spark.createDataFrame(rows, "g string, o int")
    got = sorted((r.g, r.o if r.o is not None else 99, r.row_no) for r in number_within_group(df, ["g"], ["o"]).collect())
    assert got == [("a", 0, 1), ("a", 1, 2), ("a", 1, 3), ("a", 1, 4), ("a", 99, 5), ("b", 5, 1)]


def test_islands_by_gap(spark):
    # Stays of one patient; a stay continues the previous island if it starts within 3 days of its end.
    rows = [("p", 1, day(0), day(2)), ("p", 2, day(4), day(5)), ("p", 3, day(20), day(21)),
            ("p", 4, None, None), ("q", 5, day(0), day(1))]
    df = spark.createDataFrame(rows, "pid string, id int, s date, e date")
    out = islands(
        df, ["pid"], ["s", "id"], carry=["e"],
        continues=lambda prev: F.datediff(F.col("s"), prev["e"]) <= 3,
        valid=F.col("s").isNotNull(), numbering="dense",
    )
    got = {r.id: r.island_id for r in out.collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: None, 5: 1}


def test_normalise_prefixes_drops_longer_and_blank(spark):
    rows = [("f", "g", "I2 "), ("f", "g", "I21"), ("f", "g", "I2"), ("f", "g", " "), ("f", "h", "I21"), ("f", "g", "J1")]
    df = spark.createDataFrame(rows, "family string, group_name string, code_prefix string")
    got = sorted(tuple(r) for r in normalise_prefixes(df).collect())
    assert got == [("f", "g", "I2"), ("f", "g", "J1"), ("f", "h", "I21")]


def test_broadcast_only_below_bound(spark):
    small = spark.range(10)
    big = spark.range(50)
    assert "broadcast" in str(broadcast_if_small(small, max_rows=20)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(big, max_rows=20)._jdf.queryExecution().logical()).lower()


def test_segmented_islands_equal_one_window(spark):
    # Made-up stays: one patient holds most rows and spans many months; invalid rows, NULL dates and ties included.
    rng = random.Random(11)
    rows = []
    for i in range(400):
        pid = "hot" if i < 300 else rng.choice(["p1", "p2", "p3"])
        start = rng.choice([None, *range(0, 400, 3)])
        rows.append((i, pid, day(start), rng.choice([None, 0, 1, 2]), rng.random() > 0.15))
    df = spark.createDataFrame(rows, "rid int, pid string, d date, gap int, ok boolean")

    def continues(prev):
        return F.datediff(F.col("d"), prev["d"]) <= F.coalesce(prev["gap"], F.lit(0))

    for numbering in ("position", "dense"):
        args = dict(valid=F.col("ok"), out="isl", numbering=numbering, position="pos")
        plain = islands(df, ["pid"], ["d", "rid"], ["d", "gap"], continues, **args)
        split = islands(df, ["pid"], ["d", "rid"], ["d", "gap"], continues, segment=month_segment(F.col("d")), **args)
        want = sorted(tuple(r) for r in plain.select("rid", "isl", "pos").collect())
        got = sorted(tuple(r) for r in split.select("rid", "isl", "pos").collect())
        assert got == want
        assert any(r[1] is not None for r in got)


def test_spells_are_the_same_by_month_and_in_one_task(spark):
    """Patients, their spells over three months, a whole repeated row and a copy that differs in one other column."""
    from arthrolink.plans import episodes as ep

    schema = (
        "epikey long, fyear int, study_id string, procode3 string, provspnops string, epiorder int, epistart date, epiend date, admidate date, "
        "disdate date, admidate_filled date, admimeth int, admisorc int, disdest int, dismeth string, transit int, epi_valid boolean, diag_01 string"
    )
    rows = []
    for patient in ("a", "b"):
        for i in range(40):
            day = dt.date(2015, 1, 20) + dt.timedelta(days=i + i // 3)
            out = day + dt.timedelta(days=i % 3)
            rows.append((i, 201415, patient, f"P{i // 10}", f"s{i // 4}", 1, day, out, day - dt.timedelta(days=i % 2), out, day, 81 if i % 3 else 11, 51, 19, "8", 0, i % 7 > 0, "M17"))
    rows += [rows[3], (*rows[5][:-1], None)]
    clean = spark.createDataFrame(rows, schema)
    for build in (
        lambda by_month: ep.spells(clean, by_month),
        lambda by_month: ep.cips_summary(ep.chained_spells(ep.spell_summary(ep.spells(clean, by_month)), by_month=by_month)),
        lambda by_month: ep.spells_simple(clean, by_month=by_month),
    ):
        monthly, whole = (build(x) for x in (True, False))
        assert sorted(map(str, monthly.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
    assert ep.spells(clean, False).count() == 81


def test_spells_of_ordinary_patients_need_one_shuffle(spark):
    """Numbering, summaries and chains all work on a patient's rows where the removal of repeats left them."""
    from arthrolink.plans import episodes as ep

    clean = spark.createDataFrame([], "epikey long, fyear int, study_id string, procode3 string, epiorder int, epistart date, epiend date, admidate date, disdate date, "
                                      "admidate_filled date, admimeth int, admisorc int, disdest int, dismeth string, transit int, epi_valid boolean, diag_01 string")
    chains = ep.cips_summary(ep.chained_spells(ep.spell_summary(ep.spells(clean, False)), by_month=False))
    plan = chains._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeated_episodes_are_found_by_the_hash_of_their_codes(spark):
    """A sentinel date counts as unknown; a code in another place makes another row."""
    from arthrolink.plans import episodes as ep
    from arthrolink.sources.tables import EPISODE_SCHEMA

    def episode(**values):
        day = dt.date(2015, 1, 20)
        row = {"epikey": 1, "fyear": 201415, "study_id": "a", "procode3": "P", "epistat": 3, "epistart": day, "epiend": day, "admidate": day}
        return tuple((row | values).get(c) for c in EPISODE_SCHEMA.names)

    rows = [episode(diag_01="M17"), episode(diag_01="M17", opdate_03=dt.date(1800, 1, 1)), episode(diag_02="M17"), episode(diag_01="M17", opdate_03=dt.date(2015, 1, 20))]
    raw = spark.createDataFrame(rows, EPISODE_SCHEMA)
    hashed = ep.codes_as_hash(raw)
    assert not {"diag_01", "opertn_24", "opdate_03"} & set(hashed.columns)
    assert len({r.codes_hash for r in hashed.collect()}) == 3
    assert ep.EpisodeModel(raw, None).spells().count() == 3


def test_chains_compare_no_whole_rows(spark):
    """Repeats and invalid episodes change no chain, so the chains are the same without a hash of all columns."""
    from arthrolink.plans import episodes as ep
    from arthrolink.sources.tables import EPISODE_SCHEMA

    rows = []
    for i in range(30):
        start = dt.date(2015, 1, 20) + dt.timedelta(days=i + i // 3)
        row = {"epikey": i, "fyear": 201415, "study_id": "ab"[i % 2], "procode3": f"P{i // 8}", "epiorder": 1, "epistat": 3 if i % 7 else 1, "epistart": start,
               "epiend": start + dt.timedelta(days=i % 3), "admidate": start, "disdate": start + dt.timedelta(days=i % 3), "admimeth": "81" if i % 3 else "11",
               "admisorc": "51", "disdest": "51", "dismeth": "8", "diag_01": "M17"}
        copies = [row, row, row | {"diag_01": "M16"}][: 1 + i % 3]
        rows += [tuple(copy.get(c) for c in EPISODE_SCHEMA.names) for copy in copies]
    model = ep.EpisodeModel(spark.createDataFrame(rows, EPISODE_SCHEMA), None)
    chains = model.cips()
    assert "xxhash64" not in chains._jdf.queryExecution().executedPlan().toString()
    compared = ep.cips_summary(ep.chained_spells(model.spell_summary(), by_month=False))
    assert sorted(map(str, chains.collect())) == sorted(map(str, compared.collect()))
    assert chains.where("n_spells > 1").count() > 0


def test_replacement_rows_are_read_once(spark):
    """The cohort and the choice of best copies share them; a replacement without a start is in the choice only."""
    from arthrolink.plans import episodes as ep
    from arthrolink.sources.tables import EPISODE_SCHEMA

    def episode(**values):
        row = {"fyear": 201415, "study_id": "a", "procode3": "P", "epistat": 3, "epistart": dt.date(2015, 1, 20)}
        return tuple((row | values).get(c) for c in EPISODE_SCHEMA.names)

    scans = {}

    def stage(name, df):
        scans[name] = df._jdf.queryExecution().optimizedPlan().toString().count("provspnops")  # read by no step, so only scans name it
        return df.localCheckpoint()

    rows = [episode(epikey=1, opertn_01="W371"), episode(epikey=2, opertn_01="W371", epistart=None), episode(epikey=3)]
    groups = spark.createDataFrame([("procedure", "hip_primary", "W37")], "family string, group_name string, code_prefix string")
    model = ep.EpisodeModel(spark.createDataFrame(rows, EPISODE_SCHEMA), groups, stage)
    assert [r.epikey for r in model.cohort().collect()] == [1]
    assert sorted(r.epikey for r in model.best_replacements().collect()) == [1, 2]
    assert scans["replacement_rows"] == scans["best_replacements"] == 1


def test_codes_outside_all_groups_are_not_expanded(spark, monkeypatch):
    """The test of first characters changes no tag, and goes where there are too many prefixes to list."""
    rows = spark.createDataFrame([(1, " M171", "M1", "Z9"), (2, None, "-", "K40"), (3, "I21", "M17", "")], "id int, a string, b string, c string")
    groups = spark.createDataFrame([("diag", "f", "knee", "M17"), ("diag", "f", "heart", "I2"), ("proc", "f", "other", "K40")], "kind string, family string, group_name string, code_prefix string")

    def tagged():
        found = codes.tag_rows(rows, ["id"], groups, {"diag": ["a", "b", "c"]})
        return sorted((r.id, r.group_name) for r in found.collect()), found._jdf.queryExecution().optimizedPlan().toString()

    tags, plan = tagged()
    assert tags == [(1, "knee"), (3, "heart"), (3, "knee")]
    assert "M17" in plan
    monkeypatch.setattr(codes, "TESTED_PREFIXES", 1)
    assert tagged()[0] == tags
