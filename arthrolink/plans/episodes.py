"""Hospital episodes: cleaning, quality scoring, best copy, code tags, look-back/forward, spells, chains.

Shuffle plan.  Cleaning, quality and code candidate generation are narrow (one scan stage).  Grouping by
patient happens only after unlinkable ids (NULL, placeholder, long ids) are dropped, which removes the one
key known to hold a large share of rows.  Look-back and look-forward are bucketed range joins over
per-(patient, day) pre-aggregated tags, so no window ever spans a patient's whole history.  Best copy uses a
partial ``min`` aggregate, so a group of many resubmitted copies collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arthrolink.functions.dates import SENTINEL_DATES, null_sentinel, null_sentinels_df
from arthrolink.functions.derive import (
    CCI_SUPPRESS,
    OPEN_DISCHARGE_METHODS,
    TRANSFER_METHODS,
    TRANSFER_PLACES,
    admission_filled,
    admission_method,
    coded_place,
    index_band,
    transit,
)
from arthrolink.functions.nulls import isin_ns, total
from arthrolink.operators.codes import DIAG_COLS, OPER_COLS, normalise_prefixes, tag_rows
from arthrolink.operators.islands import islands, month_segment
from arthrolink.operators.joins import broadcast_if_small, range_join
from arthrolink.operators.topn import first_per_group, number_within_group
from arthrolink.sources.tables import EPISODE_DATE_COLS

# Patient ids of this length or longer are placeholders that link to nothing.
LINKABLE_ID_LENGTH = 12
# Open range of plausible episode dates for the quality checks.
QUALITY_DATE_RANGE = ("1998-01-01", "2022-01-01")
# Trauma and orthopaedics specialty code.
ORTHOPAEDICS = "110"
# Look-back for comorbidity (five years) and look-forward for complications, in days.
LOOKBACK_DAYS = 1826
LOOKFORWARD_DAYS = 90
# Joint replacement type codes and labels; procedure groups are tested in this order, first match wins.
JR_ORDER = (("hip_primary", 1), ("knee_primary", 3), ("hip_revision", 2), ("knee_revision", 4))
JR_LABELS = {1: "Primary hip", 2: "Revision hip", 3: "Primary knee", 4: "Revision knee", 0: "None"}
# Laterality procedure codes and the side they record.
LATERALITY_CODES = {
    "Z941": "bilateral", "Z942": "right", "Z943": "left", "Z944": "unilateral",
    "Z948": "other", "Z949": "unspecified", "Z94": "unspecified",
}
# Diagnosis code families searched in patient history.
DIAG_FAMILIES = ("comorbidity", "frailty", "complication")
# Patients with more episodes than this are spread over several tasks, month by month.
LONG_HISTORY = 200_000
# Chains of spells: longest gap in days between discharge and the next admission.
CIPS_GAP_DAYS = 3
# Stays longer than this many days are treated as implausible.
MAX_STAY_DAYS = 365

CLEAN_COLUMNS = [
    "epikey", "fyear", "study_id", "procode3", "epistart", "epiend", "admidate", "disdate",
    "admimeth", "admisorc", "disdest", "transit", "admidate_filled", "epi_valid", "epidur", "epi_bad",
]


def linkable(col: Column) -> Column:
    """True for patient ids that can link to other sources (shorter than 12 characters)."""
    return F.length(col) < LINKABLE_ID_LENGTH


# ----------------------------------------------------------------------------------------------- cleaning

def clean_episodes(raw: DataFrame) -> DataFrame:
    """Raw episodes with sentinel dates nulled, admission codes recoded and derived fields added.

    Adds transit, admidate_filled, epi_valid, epidur and epi_bad; every raw column is kept (admimeth,
    admisorc and disdest become int).  One row per input row.
    """
    df = null_sentinels_df(raw, EPISODE_DATE_COLS)
    df = df.withColumns({
        "admimeth": admission_method(F.col("admimeth")),
        "admisorc": coded_place(F.col("admisorc")),
        "disdest": coded_place(F.col("disdest")),
    })
    present = [F.col(c).isNotNull() for c in ("study_id", "admidate", "procode3", "epikey", "epistart", "epiend")]
    valid = present[0]
    for p in present[1:]:
        valid = valid & p
    return df.withColumns({
        "transit": transit(F.col("admisorc"), F.col("admimeth"), F.col("disdest")),
        "admidate_filled": admission_filled(F.col("admidate"), F.col("epistart"), F.col("epiorder"), F.col("admimeth"), F.col("admisorc")),
        "epi_valid": valid & (F.col("epistat") == 3),
        "epidur": F.datediff(F.col("epiend"), F.col("epistart")),
    }).withColumn("epi_bad", F.col("epidur") < 0)


def with_row_quality(clean: DataFrame) -> DataFrame:
    """Add quality flags rq1-rq14 (0 good, 1 bad) and their NULL-propagating sum rq."""
    lo, hi = (F.lit(d).cast("date") for d in QUALITY_DATE_RANGE)

    def bad_date(c: str) -> Column:
        d = F.col(c)
        return F.when(d.isNull() | ~((d > lo) & (d < hi)), 1).otherwise(0)

    age = F.col("startage")
    flags = {
        "rq1": F.col("admimeth").isNull().cast("int"),
        "rq2": F.col("admisorc").isNull().cast("int"),
        "rq3": F.col("disdest").isNull().cast("int"),
        "rq4": F.when(age.isNull() | ~((age > 18) & (age < 105)), 1).otherwise(0),
        "rq5": bad_date("admidate"),
        "rq6": bad_date("disdate"),
        "rq7": bad_date("epistart"),
        "rq8": bad_date("epiend"),
        "rq9": (~((F.col("mainspef") == ORTHOPAEDICS) | (F.col("tretspef") == ORTHOPAEDICS))).cast("int"),
        "rq10": F.col("opertn_01").isin("", "-").cast("int"),
        "rq11": (F.col("diag_01") == "").cast("int"),
        "rq12": (F.col("diag_02") == "").cast("int"),
        "rq13": (F.col("diag_03") == "").cast("int"),
        "rq14": bad_date("opdate_01"),
    }
    df = clean.withColumns(flags)
    return df.withColumn("rq", total([F.col(f"rq{i}") for i in range(1, 15)]))


def best_copy(scored: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (study_id, procode3, epistart, epiend) among linkable episodes: lowest rq, then epikey, fyear.

    Copies of one episode that still tie are taken valid first, then youngest age, so the choice is stable.
    """
    keys = ["study_id", "procode3", "epistart", "epiend"]
    cols = ["epikey", "fyear", "rq", *extra]
    order = ["rq", "epikey", "fyear", ~F.coalesce(F.col("epi_valid"), F.lit(False)), "startage"]
    return first_per_group(scored.filter(linkable(F.col("study_id"))), keys, order, cols=cols)


# ------------------------------------------------------------------------------------------------ codes

def prefix_table(code_groups: DataFrame) -> DataFrame:
    """Normalised prefixes with the code kind they search: diagnosis groups 'diag', procedure groups 'proc'."""
    norm = normalise_prefixes(code_groups.filter(F.col("family") != "laterality"))
    kind = F.when(F.col("family") == "procedure", F.lit("proc")).otherwise(F.lit("diag"))
    return norm.withColumn("kind", kind)


def episode_tags(episodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Distinct (epikey, fyear, family, group_name) for every code group hit by an episode's codes."""
    hits = tag_rows(episodes, ["epikey", "fyear"], prefixes, {"diag": DIAG_COLS, "proc": OPER_COLS})
    return hits.distinct()


def replacement_type(episodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """jr and jr_label per (epikey, fyear) that has any procedure group."""
    proc = prefixes.filter(F.col("kind") == "proc")
    hits = tag_rows(episodes, ["epikey", "fyear"], proc, {"proc": OPER_COLS})
    flags = hits.groupBy("epikey", "fyear").agg(
        *[F.max(F.col("group_name") == g).alias(g) for g, _ in JR_ORDER]
    )
    jr = None
    for g, code in JR_ORDER:
        jr = F.when(F.col(g), F.lit(code)) if jr is None else jr.when(F.col(g), F.lit(code))
    jr = jr.otherwise(F.lit(0))
    label = None
    for code, text in JR_LABELS.items():
        label = F.when(F.col("jr") == code, F.lit(text)) if label is None else label.when(F.col("jr") == code, F.lit(text))
    return flags.select("epikey", "fyear", jr.alias("jr")).withColumn("jr_label", label)


def laterality(episodes: DataFrame) -> DataFrame:
    """Side per (epikey, fyear) from the last procedure column holding a laterality code."""
    codes = F.transform(F.array_compact(F.array(*OPER_COLS)), lambda c: F.trim(c))
    last = F.try_element_at(F.filter(codes, lambda c: c.isin(list(LATERALITY_CODES))), F.lit(-1))
    sides = F.create_map(*[F.lit(text) for pair in LATERALITY_CODES.items() for text in pair])
    coded = episodes.select("epikey", "fyear", last.alias("code")).filter(F.col("code").isNotNull())
    per_row = coded.select("epikey", "fyear", sides[F.col("code")].alias("side"))
    return per_row.groupBy("epikey", "fyear").agg(F.max("side").alias("side"))


def unpivot_codes(episodes: DataFrame) -> DataFrame:
    """One row per input row and non-blank code column: epikey, fyear, kind ('diag'/'proc'), pos, code (trimmed)."""
    cells = [F.struct(F.lit("diag").alias("kind"), F.lit(i + 1).alias("pos"), F.trim(F.col(c)).alias("code")) for i, c in enumerate(DIAG_COLS)]
    cells += [F.struct(F.lit("proc").alias("kind"), F.lit(i + 1).alias("pos"), F.trim(F.col(c)).alias("code")) for i, c in enumerate(OPER_COLS)]
    long = episodes.select("epikey", "fyear", F.inline(F.array(*cells)))
    return long.filter(F.col("code").isNotNull() & (F.col("code") != ""))


# ------------------------------------------------------------------------------------- look-back / forward

def history(clean: DataFrame) -> DataFrame:
    """Episodes usable as patient history: linkable id and a known episode start."""
    return clean.filter(linkable(F.col("study_id")) & F.col("epistart").isNotNull())


def replacement_rows(clean: DataFrame, jr: DataFrame) -> DataFrame:
    """Distinct (epikey, fyear, study_id, epistart) of linkable rows that are joint replacements (jr 1-4)."""
    rows = clean.filter(linkable(F.col("study_id"))).select("epikey", "fyear", "study_id", "epistart")
    return rows.join(jr.filter(F.col("jr").between(1, 4)).select("epikey", "fyear"), ["epikey", "fyear"], "left_semi").distinct()


def history_tags(clean: DataFrame, prefixes: DataFrame, families: Sequence[str]) -> DataFrame:
    """Distinct (study_id, h_day, family, group_name) of diagnosis groups coded in usable history rows."""
    pf = prefixes.filter(F.col("family").isin(list(families)) & (F.col("kind") == "diag"))
    hist = history(clean).select("study_id", F.col("epistart").alias("h_day"), *DIAG_COLS)
    return tag_rows(hist, ["study_id", "h_day"], pf, {"diag": DIAG_COLS}).distinct()


def window_hits(tags: DataFrame, cohort: DataFrame, families: Sequence[str], before: int, after: int) -> DataFrame:
    """Distinct (epikey, fyear, group_name) of tagged history days within ``[-before, after]`` days of the cohort row.

    The history is already reduced to distinct (patient, day, group), and the range join keys on patient
    and day bucket, so a long history is spread over many join keys.
    """
    t = tags.filter(F.col("family").isin(list(families))).select("study_id", "h_day", "group_name")
    probe = cohort.select("epikey", "fyear", "study_id", F.col("epistart").alias("c_day"))
    pairs = range_join(probe, t, ["study_id"], "c_day", "h_day", -before, after)
    return pairs.select("epikey", "fyear", "group_name").distinct()


def window_groups(
    clean: DataFrame,
    cohort: DataFrame,
    prefixes: DataFrame,
    families: Sequence[str],
    before: int,
    after: int,
) -> DataFrame:
    """Distinct (epikey, fyear, group_name) of groups coded in the patient's history within the window."""
    return window_hits(history_tags(clean, prefixes, families), cohort, families, before, after)


def weighted_index(cohort: DataFrame, lookback: DataFrame, code_groups: DataFrame,
                   suppress: Sequence[tuple[str, str]] = CCI_SUPPRESS) -> DataFrame:
    """Weighted comorbidity index and band per cohort (epikey, fyear), 0 when no group is present.

    Score = sum of group weights present, where a dominated group counts 0 when its dominating group is
    present; negative scores become 0.
    """
    weights = broadcast_if_small(
        code_groups.filter(F.col("family") == "comorbidity").groupBy("group_name").agg(F.max("weight").alias("weight"))
    )
    flags = lookback.join(weights, ["group_name"], "inner")
    aggs = [F.sum("weight").alias("__sum")]
    for i, (dom, by) in enumerate(suppress):
        aggs += [
            F.max(F.when(F.col("group_name") == dom, F.col("weight"))).alias(f"__w{i}"),
            F.max(F.col("group_name") == by).alias(f"__b{i}"),
        ]
    per = flags.groupBy("epikey", "fyear").agg(*aggs)
    score = F.col("__sum")
    for i in range(len(suppress)):
        score = score - F.when(F.col(f"__w{i}").isNotNull() & F.coalesce(F.col(f"__b{i}"), F.lit(False)), F.col(f"__w{i}")).otherwise(0)
    per = per.select("epikey", "fyear", F.greatest(score, F.lit(0)).cast("int").alias("cci"))
    keys = cohort.select("epikey", "fyear").distinct()
    out = keys.join(per, ["epikey", "fyear"], "left").withColumn("cci", F.coalesce(F.col("cci"), F.lit(0)))
    return out.withColumn("cci_band", index_band(F.col("cci")))


# ------------------------------------------------------------------------------------- spells and chains

# Episode order within a patient's stay at one provider, then the remaining spell columns so that copies of an
# episode that differ only in those columns always sort the same way.
SPELL_ORDER = ["epistart", "epiend", "epiorder", "transit", "epikey", "fyear"]
SPELL_TIE_BREAK = ["admidate", "disdate", "dismeth", "disdest", "admimeth", "admisorc", "epi_valid"]

SPELL_COLUMNS = [
    "epikey", "fyear", "study_id", "procode3", "epistart", "epiend", "epiorder", "transit", "admidate",
    "admidate_filled", "dismeth", "disdate", "disdest", "admimeth", "admisorc", "epi_valid",
]


def codes_as_hash(raw: DataFrame) -> DataFrame:
    """Raw episodes with one number, ``codes_hash``, instead of their codes and procedure dates.

    Repeats of a row are found by it at a fraction of the cost of cleaning and comparing these columns one by one.
    Sentinel dates count as unknown.
    """
    dates = [c for c in EPISODE_DATE_COLS if c.startswith("opdate_")]
    codes = [*DIAG_COLS, *OPER_COLS]
    unknown = F.lit(SENTINEL_DATES[0]).cast("date")
    known = F.transform(F.array(*dates), lambda d: F.coalesce(null_sentinel(d), unknown))
    others = [c for c in raw.columns if c not in (*dates, *codes)]
    return raw.select(*others, F.xxhash64(*codes, *[F.col(c).isNull() for c in codes], known).alias("codes_hash"))


def distinct_episodes(clean: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``columns`` of the linkable episodes without exact repeats of whole rows.

    Rows are repeats when they agree in ``columns`` and in a hash of all others, so the others are never shuffled.
    With ``by``, rows equal in it are brought together, and later steps per such group need no other shuffle.
    """
    others = [c for c in clean.columns if c not in columns]
    rest = F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("__rest")
    rows = clean.filter(linkable(F.col("study_id"))).select(*columns, rest)
    return (rows.repartition(*by) if by else rows).distinct().drop("__rest")


def has_long_history(episodes: DataFrame) -> bool:
    """Whether a linkable patient has more than ``LONG_HISTORY`` episodes, too many to number in one task."""
    counts = episodes.filter(linkable(F.col("study_id"))).groupBy("study_id").agg(F.count(F.lit(1)).alias("n"))
    return not counts.filter(F.col("n") > LONG_HISTORY).isEmpty()


def spells(clean: DataFrame, by_month: bool = True) -> DataFrame:
    """Label hospital spells per (study_id, procode3); one row per distinct linkable episode.

    Order: epistart, epiend, epiorder, transit, epikey, fyear, then the other columns (NULLs last).  A valid row continues the
    previous valid row's spell when the admission date is equal, or the start is equal, or the previous
    discharge method is 8/9 with this start on the previous end.  spell_id is the position of the opening
    row; invalid rows get NULL.  ``pos`` keeps each row's position.  ``by_month`` spreads a patient over several tasks.
    """
    return numbered_spells(distinct_episodes(clean, SPELL_COLUMNS, by=() if by_month else ["study_id"]), by_month)


def spells_of_valid(clean: DataFrame, by_month: bool = True) -> DataFrame:
    """The spells of ``spells`` from valid episodes alone, for what reads neither positions nor counts of episodes.

    Invalid episodes belong to no spell, and a repeated one always continues the spell of the first.  So spells
    open and end with the same episodes and keep their order, and no whole rows need to be compared.
    """
    rows = clean.filter(linkable(F.col("study_id")) & F.col("epi_valid")).select(*SPELL_COLUMNS)
    return numbered_spells(rows if by_month else rows.repartition("study_id"), by_month)


def numbered_spells(base: DataFrame, by_month: bool) -> DataFrame:
    """``base`` (``SPELL_COLUMNS``) with spell_id and pos, as ``spells`` describes them."""
    def continues(prev: Column) -> Column:
        return (
            (F.col("admidate") == prev["admidate"])
            | (F.col("epistart") == prev["epistart"])
            | (prev["dismeth"].isin(list(OPEN_DISCHARGE_METHODS)) & (F.col("epistart") == prev["epiend"]))
        )

    return islands(
        base, ["study_id", "procode3"],
        [*SPELL_ORDER, *SPELL_TIE_BREAK],
        ["admidate", "epistart", "dismeth", "epiend"], continues,
        valid=F.col("epi_valid"), out="spell_id", position="pos", segment=month_segment(F.col("epistart")) if by_month else None,
    )


def spell_summary(spelled: DataFrame) -> DataFrame:
    """One row per (study_id, procode3, spell_id): opening episode, episode count, last discharge, latest end."""
    valid = spelled.filter(F.col("spell_id").isNotNull())
    first = F.struct("epikey", "fyear", "admidate_filled", "admimeth", "admisorc")
    last = F.struct("disdate", "disdest", "dismeth")
    agg = valid.groupBy("study_id", "procode3", "spell_id").agg(
        F.min_by(first, F.col("pos")).alias("__f"),
        F.count(F.lit(1)).alias("n_episodes"),
        F.max_by(last, F.col("pos")).alias("__l"),
        F.max("epiend").alias("max_epiend"),
    )
    return agg.select(
        "study_id", "procode3", "spell_id",
        F.col("__f.epikey").alias("first_epikey"), F.col("__f.fyear").alias("first_fyear"),
        F.col("__f.admidate_filled").alias("admidate_filled"), F.col("__f.admimeth").alias("admimeth"),
        F.col("__f.admisorc").alias("admisorc"), "n_episodes",
        F.col("__l.disdate").alias("disdate"), F.col("__l.disdest").alias("disdest"), F.col("__l.dismeth").alias("dismeth"),
        "max_epiend",
    )


def chained_spells(summary: DataFrame, gap_days: int = CIPS_GAP_DAYS, by_month: bool = True) -> DataFrame:
    """Label continuous inpatient spells: spells joined by transfers, per patient.

    Order: admidate_filled, max_epiend, procode3, spell_id.  A spell continues the previous one when its
    admission is at most ``gap_days`` after the previous discharge and the previous spell discharged to
    another provider, or this one came from another provider or by a transfer method.  ``by_month`` is that of ``spells``.
    """
    def continues(prev: Column) -> Column:
        gap_ok = F.datediff(F.col("admidate_filled"), prev["disdate"]) <= gap_days
        transfer = (
            isin_ns(prev["disdest"], TRANSFER_PLACES)
            | isin_ns(F.col("admisorc"), TRANSFER_PLACES)
            | isin_ns(F.col("admimeth"), TRANSFER_METHODS)
        )
        return gap_ok & transfer

    return islands(
        summary, ["study_id"], ["admidate_filled", "max_epiend", "procode3", "spell_id"],
        ["disdate", "disdest"], continues, out="cips_id", position="cpos",
        segment=month_segment(F.col("admidate_filled")) if by_month else None,
    )


def cips_summary(chained: DataFrame) -> DataFrame:
    """One row per (study_id, cips_id): first admission, first and last provider, spell count, latest discharge."""
    first = F.struct(F.col("admidate_filled").alias("admidate"), "procode3", "first_epikey", "first_fyear")
    agg = chained.groupBy("study_id", "cips_id").agg(
        F.min_by(first, F.col("cpos")).alias("__f"),
        F.max_by(F.col("procode3"), F.col("cpos")).alias("last_procode3"),
        F.count(F.lit(1)).alias("n_spells"),
        F.max("disdate").alias("disdate"),
    )
    return agg.select(
        "study_id", "cips_id", F.col("__f.admidate").alias("admidate"),
        F.col("__f.procode3").alias("first_procode3"), "last_procode3", "n_spells", "disdate",
        F.col("__f.first_epikey").alias("first_epikey"), F.col("__f.first_fyear").alias("first_fyear"),
    )


def spells_simple(clean: DataFrame, gap_days: int = 2, transfer_method: int = 81, by_month: bool = True) -> DataFrame:
    """Alternative numbering: spells by equal provider spell number, provider and admission date; chains by a
    gap of at most ``gap_days`` days and a transfer admission method.  Dense numbers per patient.  ``by_month`` is
    that of ``spells``."""
    base = distinct_episodes(
        clean, ["epikey", "fyear", "study_id", "provspnops", "procode3", "admidate", "epistart", "disdate", "admimeth"],
        by=() if by_month else ["study_id"],
    )
    # Rows are in admission order, so the admission month never decreases along them or along the spells.
    segment = month_segment(F.col("admidate")) if by_month else None

    def same_spell(prev: Column) -> Column:
        return (
            (F.col("provspnops") == prev["provspnops"])
            & (F.col("procode3") == prev["procode3"])
            & (F.col("admidate") == prev["admidate"])
        )

    rows = islands(
        base, ["study_id"], ["admidate", "epistart", "epikey", "fyear", "procode3", "provspnops", "disdate", "admimeth"],
        ["provspnops", "procode3", "admidate"], same_spell, out="spell_no", numbering="dense", position="pos", segment=segment,
    )
    spell = Window.partitionBy("study_id", "spell_no")
    rows = rows.withColumns({"spell_disdate": F.max("disdate").over(spell), "opens": F.col("pos") == F.min("pos").over(spell)})

    def same_chain(prev: Column) -> Column:
        return (F.datediff(F.col("admidate"), prev["spell_disdate"]) <= gap_days) & (F.col("admimeth") == transfer_method)

    # The row that opens a spell stands for it; the spell's other rows take over its chain.
    chains = islands(rows, ["study_id"], ["spell_no", "pos"], ["spell_disdate"], same_chain, valid=F.col("opens"), out="chain_no",
                     numbering="dense", segment=segment)
    return chains.select("epikey", "fyear", "study_id", "spell_no", F.max("chain_no").over(spell).alias("chain_no"))


# ----------------------------------------------------------------------------------------- working table

class EpisodeModel:
    """The episode stages of one extract, built lazily from the raw episodes and the code groups.

    ``stage(name, df)`` decides what happens to a stage that several later stages reuse (replacement
    type, cohort, look-back, look-forward, chains, working table).  The default keeps it lazy; a job
    runner passes a writer that stores it once on shared storage and returns the stored table, so each
    reused stage is computed once per run instead of once per branch of the plan.
    """

    def __init__(self, raw: DataFrame, code_groups: DataFrame,
                 stage: Callable[[str, DataFrame], DataFrame] | None = None):
        self.raw = raw
        self.code_groups = code_groups
        self.clean = clean_episodes(raw)
        self.stays = clean_episodes(codes_as_hash(raw))
        self.scored = with_row_quality(self.clean)
        self._stage = stage or (lambda name, df: df)
        self._kept: dict[str, DataFrame] = {}
        self._by_month: bool | None = None

    @property
    def prefixes(self) -> DataFrame:
        return self._keep("code_prefixes", lambda: prefix_table(self.code_groups))

    def _keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._kept:
            self._kept[name] = self._stage(name, build())
        return self._kept[name]

    def best(self, extra: Sequence[str] = ()) -> DataFrame:
        return best_copy(self.scored, extra)

    def best_replacements(self) -> DataFrame:
        """The best copies among episodes that begin with a replacement; no other episode is a copy of one.

        An unknown start counts as a start of its own, as it does among copies.
        """
        def build() -> DataFrame:
            starts = self.replaced().select(F.col("study_id").alias("__id"), F.col("epistart").alias("__start")).distinct()
            same = (F.col("study_id") == F.col("__id")) & F.col("epistart").eqNullSafe(F.col("__start"))
            return best_copy(self.scored.join(starts, same, "left_semi"))

        return self._keep("best_replacements", build)

    def jr(self) -> DataFrame:
        return self._keep("replacement_type", lambda: replacement_type(self.clean, self.prefixes))

    def replaced(self) -> DataFrame:
        return self._keep("replacement_rows", lambda: replacement_rows(self.clean, self.jr()))

    def cohort(self) -> DataFrame:
        """Joint replacements with a known start, which have a place in the patient's history."""
        return self.replaced().filter(F.col("epistart").isNotNull())

    def history_tags(self) -> DataFrame:
        """Diagnosis groups per (patient, day) of usable history, tagged once for look-back and look-forward."""
        return self._keep("history_tags", lambda: history_tags(self.clean, self.prefixes, DIAG_FAMILIES))

    def lookback(self, cohort: DataFrame | None = None) -> DataFrame:
        if cohort is None:
            return self._keep("lookback", lambda: self.lookback(self.cohort()))
        return window_hits(self.history_tags(), cohort, ["comorbidity", "frailty"], LOOKBACK_DAYS, 0)

    def lookforward(self, cohort: DataFrame | None = None) -> DataFrame:
        if cohort is None:
            return self._keep("lookforward", lambda: self.lookforward(self.cohort()))
        return window_hits(self.history_tags(), cohort, ["complication"], 0, LOOKFORWARD_DAYS)

    def custom_window(self, groups: DataFrame, before: int, after: int, cohort: DataFrame | None = None) -> DataFrame:
        """Window flags for a user prefix table (columns kind, family, group_name, code_prefix)."""
        cohort = cohort if cohort is not None else self.cohort()
        families = groups.withColumn("family", F.lit("custom")).withColumn("kind", F.lit("diag"))
        return window_groups(self.clean, cohort, families, ["custom"], before, after)

    def index(self, cohort: DataFrame | None = None) -> DataFrame:
        lookback = self.lookback(cohort)
        cohort = cohort if cohort is not None else self.cohort()
        return weighted_index(cohort, lookback, self.code_groups)

    def by_month(self) -> bool:
        """Whether spells are numbered month by month, as a patient's history is too long for one task."""
        if self._by_month is None:
            self._by_month = has_long_history(self.raw)
        return self._by_month

    def spells(self) -> DataFrame:
        return spells(self.stays, self.by_month())

    def spells_simple(self) -> DataFrame:
        return spells_simple(self.stays, by_month=self.by_month())

    def spell_summary(self) -> DataFrame:
        return spell_summary(self.spells())

    def kept_spell_summary(self) -> DataFrame:
        """The spell summary as a stage, for jobs that read it beside the chains made from it."""
        return self._keep("spell_summary", self.spell_summary)

    def cips(self) -> DataFrame:
        def build() -> DataFrame:
            summary = self._kept.get("spell_summary")
            if summary is None:
                summary = spell_summary(spells_of_valid(self.clean, self.by_month()))
            return cips_summary(chained_spells(summary, by_month=self.by_month()))

        return self._keep("cips", build)

    def working_table(self) -> DataFrame:
        return self._keep("working_table", lambda: working_table(self))


def working_table(m: EpisodeModel) -> DataFrame:
    """Replacement episodes kept as best copies, with jr, index, look-back/forward counts, chain dates, stay.

    One row per (epikey, fyear).  The chain is the continuous inpatient spell opened by this episode.
    """
    cohort = m.cohort()
    best = m.best_replacements().select("epikey", "fyear").distinct()
    base = cohort.join(best, ["epikey", "fyear"], "left_semi")
    base = first_per_group(base, ["epikey", "fyear"], ["study_id", "epistart"], cols=["study_id"])
    n_back = m.lookback().groupBy("epikey", "fyear").agg(F.count(F.lit(1)).cast("int").alias("n_lookback"))
    n_fwd = m.lookforward().groupBy("epikey", "fyear").agg(F.count(F.lit(1)).cast("int").alias("n_complications"))
    chains = m.cips().select(F.col("first_epikey").alias("epikey"), F.col("first_fyear").alias("fyear"),
                             F.col("admidate").alias("cips_admidate"), F.col("disdate").alias("cips_disdate"))
    opened = chains.join(cohort, ["epikey", "fyear"], "left_semi")  # most chains begin with another episode
    chains = first_per_group(opened, ["epikey", "fyear"], ["cips_admidate", "cips_disdate"])
    out = (
        base.join(m.jr().select("epikey", "fyear", "jr"), ["epikey", "fyear"], "left")
        .join(m.index().select("epikey", "fyear", "cci"), ["epikey", "fyear"], "left")
        .join(n_back, ["epikey", "fyear"], "left")
        .join(n_fwd, ["epikey", "fyear"], "left")
        .join(chains, ["epikey", "fyear"], "left")
    )
    stay = F.abs(F.datediff(F.col("cips_disdate"), F.col("cips_admidate")))
    return out.select(
        "epikey", "fyear", "study_id", "jr", "cci",
        F.coalesce(F.col("n_lookback"), F.lit(0)).alias("n_lookback"),
        F.coalesce(F.col("n_complications"), F.lit(0)).alias("n_complications"),
        "cips_admidate", "cips_disdate",
        F.when(stay <= MAX_STAY_DAYS, stay).alias("los"),
    )


def duplicate_numbers(scored: DataFrame) -> DataFrame:
    """Number rows per (study_id, epistart, procode3) by epikey, fyear, rq among linkable episodes."""
    rows = scored.filter(linkable(F.col("study_id")))
    numbered = number_within_group(rows, ["study_id", "epistart", "procode3"], ["epikey", "fyear", "rq"], out="dup_no")
    return numbered.select("epikey", "fyear", "dup_no")


def cohort_attrition(m: EpisodeModel) -> DataFrame:
    """Rows left after each exclusion step from raw episodes to the replacement cohort."""
    raw = m.raw.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(linkable(F.col("study_id"))).alias("s2"),
    )
    best = m.best(extra=["epi_valid", "startage"]).join(m.jr().select("epikey", "fyear", "jr"), ["epikey", "fyear"], "left")
    is_jr = F.coalesce(F.col("jr").between(1, 4), F.lit(False))
    valid = is_jr & F.coalesce(F.col("epi_valid"), F.lit(False))
    adult = valid & F.coalesce(F.col("startage").between(18, 105), F.lit(False))
    later = best.agg(
        F.count(F.lit(1)).alias("s3"), F.count_if(is_jr).alias("s4"),
        F.count_if(valid).alias("s5"), F.count_if(adult).alias("s6"),
    )
    labels = {
        1: "all rows", 2: "linkable patient id", 3: "best copy per episode",
        4: "joint replacement", 5: "valid episode", 6: "age 18 to 105",
    }

    def stack(df: DataFrame, steps: Sequence[int]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(s).alias("step"), F.lit(labels[s]).alias("label"), F.col(f"s{s}").cast("long").alias("remaining"))
            for s in steps
        ])))

    long = stack(raw, [1, 2]).unionByName(stack(later, [3, 4, 5, 6]))
    prev = F.lag("remaining").over(Window.orderBy("step"))
    return long.withColumn("excluded", F.coalesce(prev - F.col("remaining"), F.lit(0)).cast("long"))


def distinct_in_window(chains: DataFrame, days: int = 90) -> DataFrame:
    """Per chain, the patient's chains admitted from its admission to ``days`` later (both included).

    Chains with a NULL admission count the patient's chains with a NULL admission.
    """
    probe = chains.select("study_id", "cips_id", F.col("admidate").alias("a_day"))
    other = chains.select("study_id", F.col("cips_id").alias("o_id"), F.col("admidate").alias("o_day"))
    dated = range_join(probe, other, ["study_id"], "a_day", "o_day", 0, days).groupBy("study_id", "cips_id").agg(
        F.count(F.lit(1)).alias("__n")
    )
    undated = chains.filter(F.col("admidate").isNull()).groupBy("study_id").agg(F.count(F.lit(1)).alias("__u"))
    out = chains.select("study_id", "cips_id", "admidate").join(dated, ["study_id", "cips_id"], "left").join(undated, ["study_id"], "left")
    n = F.when(F.col("admidate").isNull(), F.col("__u")).otherwise(F.col("__n"))
    return out.select("study_id", "cips_id", F.coalesce(n, F.lit(0)).cast("long").alias("n_cips_90d"))


def hospital_days(working: DataFrame, chains: DataFrame, days: int = 90) -> DataFrame:
    """Days in hospital within ``days`` after each working-table admission, stays clipped at the window end."""
    probe = working.filter(F.col("cips_admidate").isNotNull()).select("epikey", "fyear", "study_id", F.col("cips_admidate").alias("d"))
    stays = chains.select("study_id", F.col("admidate").alias("c_adm"), F.col("disdate").alias("c_dis"))
    pairs = range_join(probe, stays, ["study_id"], "d", "c_adm", 0, days)
    end = F.date_add(F.col("d"), days)
    inside = F.greatest(F.lit(0), F.datediff(F.least(F.col("c_dis"), end), F.col("c_adm")))
    per = pairs.groupBy("epikey", "fyear").agg(F.sum(F.coalesce(inside, F.lit(0))).alias("__days"))
    return probe.select("epikey", "fyear").distinct().join(per, ["epikey", "fyear"], "left").select(
        "epikey", "fyear", F.coalesce(F.col("__days"), F.lit(0)).cast("int").alias("days_90d")
    )


def readmissions(working: DataFrame, chains: DataFrame, windows: Mapping[str, int] = {"n30": 30, "n90": 90}) -> DataFrame:
    """Chains admitted one to N days after the discharge date, per working-table row with a discharge.

    A stay that begins and ends on one day is thus no readmission of itself.
    """
    probe = working.filter(F.col("cips_disdate").isNotNull()).select("epikey", "fyear", "study_id", F.col("cips_disdate").alias("dis"))
    stays = chains.select("study_id", F.col("admidate").alias("c_adm"))
    widest = max(windows.values())
    pairs = range_join(probe, stays, ["study_id"], "dis", "c_adm", 1, widest)
    gap = F.datediff(F.col("c_adm"), F.col("dis"))
    per = pairs.groupBy("epikey", "fyear").agg(*[F.count_if(gap <= d).alias(name) for name, d in windows.items()])
    out = probe.select("epikey", "fyear").distinct().join(per, ["epikey", "fyear"], "left")
    return out.select("epikey", "fyear", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in windows])
