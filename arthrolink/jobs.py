"""Named jobs.  Each takes ``(spark, data_dir)``, reads the delivered tables of ``data_dir`` and returns a
DataFrame with the job's published columns.

Jobs that produce a stage table (clean episodes, deaths, questionnaires, registry tables, the working
table and linked tables) write it (to ``out_dir`` when given, else under a fresh folder of the session's
``spark.checkpoint.dir``) and return the table read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.functions.derive import deprivation_band as _deprivation_band
from arthrolink.functions.derive import ethnic_group as _ethnic_group
from arthrolink.functions.derive import responder
from arthrolink.operators.codes import groups_table, normalise_prefixes
from arthrolink.operators.summary import freq, key_report, missingness, term_search
from arthrolink.plans import episodes as ep
from arthrolink.plans import linkage as lk
from arthrolink.plans import outcomes as oc
from arthrolink.plans import registry as rg
from arthrolink.plans.deaths import clean_deaths
from arthrolink.plans.proms import PRIMARY_THRESHOLDS, clean_proms
from arthrolink.sources.loads import load_years, year_counts
from arthrolink.sources.tables import Sources, export_csv, new_run_dir, type_conflicts, types_by_part, write_stage


# ------------------------------------------------------------------------------------------------ shared

class Study:
    """All cleaned stages of one data folder, built lazily and shared by the jobs of one call.

    Stages that several parts of a job reuse (registry tables, deaths, questionnaires, the episode
    cohort, chains and working table, linked tables, outcomes) are written once under a fresh folder of
    the session's shared storage and read back, which computes them once and cuts the lineage; with
    ``store=False`` everything stays lazy.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: bool = True):
        self.spark = spark
        self.src = Sources(spark, data_dir)
        self.store = store
        self._m = None
        self._kept: dict[str, DataFrame] = {}

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as a stage table of this run (or keep it lazy without storage)."""
        return write_stage(df, new_run_dir(self.spark, name)) if self.store else df

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._kept:
            self._kept[name] = self.stage(name, build())
        return self._kept[name]

    @property
    def episodes(self) -> ep.EpisodeModel:
        if self._m is None:
            self._m = ep.EpisodeModel(self.src.apc_episodes, self.src.code_groups, stage=self.stage)
        return self._m

    def primaries(self) -> DataFrame:
        return self._keep("primaries", lambda: rg.clean_primaries(self.src.joint_primaries))

    def revisions(self) -> DataFrame:
        return self._keep("revisions", lambda: rg.reason(rg.clean_revisions(self.src.joint_revisions)))

    def sequenced(self) -> DataFrame:
        return self._keep("revision_sequence", lambda: rg.revision_sequence(self.revisions(), self.primaries()))

    def first_revisions(self) -> DataFrame:
        return rg.first_revision_cohort(self.sequenced())

    def deaths(self) -> DataFrame:
        return self._keep("deaths", lambda: clean_deaths(self.src.death_records))

    def proms(self) -> DataFrame:
        return self._keep("proms", lambda: clean_proms(self.src.prom_records))

    def working(self) -> DataFrame:
        return self.episodes.working_table()

    def linked_first_revision(self) -> DataFrame:
        return self._keep("linked_first_revision", lambda: lk.link(
            self.first_revisions(), ["revision_procedure_id"], self.deaths(), self.working(), self.proms()
        ))

    def linked_first_primary(self) -> DataFrame:
        return self._keep("linked_first_primary", lambda: lk.link(
            lk.first_primary_cohort(self.primaries()), ["primary_procedure_id"], self.deaths(), self.working(), self.proms()
        ))

    def revision_answers(self) -> DataFrame:
        """First revisions with their own questionnaire; hips have the reason of the hip hierarchy as reason_group."""
        linked = lk.attach_deaths(self.first_revisions(), self.deaths())
        linked = lk.attach_episode(linked, ["revision_procedure_id"], self.working())
        fields = ["proms_serial_no", "q1_score", "q2_score", "q1_eq5d_index", "q2_eq5d_index"]
        linked = lk.attach_questionnaire(linked, ["revision_procedure_id"], clean_proms(self.src.revision_proms), fields)
        hips = rg.hip_reasons(self.src.joint_revisions, self.src.hip_revision_details).select("revision_procedure_id", F.col("reason").alias("hip_reason"))
        answered = linked.where(F.col("proms_serial_no").isNotNull()).join(hips, "revision_procedure_id", "left")
        return answered.withColumn("reason_group", F.when(F.col("joint") == "hip", F.col("hip_reason")).otherwise(F.col("reason_group")))

    def outcome(self) -> DataFrame:
        return self._keep("rerevision_outcome", lambda: oc.rerevision_outcome(
            self.first_revisions(), self.sequenced(), self.primaries(), self.deaths()
        ).join(self.revisions().select("revision_procedure_id", "reason_group"), ["revision_procedure_id"], "left"))

    def partial_knees(self) -> DataFrame:
        return self._keep("partial_knees", lambda: oc.partial_knee_cohort(self.primaries(), self.sequenced(), self.deaths()))


LINK_COLS = ["nn_nid", "dod", "epikey", "day_diff", "cci", "los", "proms_serial_no", "change"]


# ------------------------------------------------------------------------------------------------ episodes

# Each distinct ethnicity code and its five-group label.
ETHNIC_GROUP_SQL = r"""
SELECT ethnos,
    CASE WHEN trim(ethnos) IN ('A', 'B', 'C') THEN 'White'
         WHEN trim(ethnos) IN ('D', 'E', 'F', 'G') THEN 'Mixed'
         WHEN trim(ethnos) IN ('H', 'J', 'K', 'L') THEN 'Asian/Asian British'
         WHEN trim(ethnos) IN ('M', 'N', 'P') THEN 'Black/Black British'
         WHEN trim(ethnos) IN ('R', 'S') THEN 'Chinese/Other'
         ELSE 'Not specified' END AS ethnic5
FROM (SELECT DISTINCT ethnos FROM apc_episodes)
"""


def ethnic_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ethnicity code with its five-group label."""
    codes = Sources(spark, data_dir).apc_episodes.select("ethnos").distinct()
    return codes.select("ethnos", _ethnic_group(F.col("ethnos")).alias("ethnic5"))


# Each distinct deprivation decile text and its band.
DEPRIVATION_BAND_SQL = r"""
SELECT imd04_decile,
    CASE WHEN imd04_decile IS NULL OR norm IN ('', 'Null') THEN 'Not specified'
         WHEN norm IN ('Most deprived 10%', 'More deprived 40-50%') THEN 'Most deprived 20%'
         WHEN norm IN ('More deprived 20-30%', 'More deprived 30-40%') THEN 'More deprived 20-40%'
         WHEN norm IN ('More deprived 10-20%', 'Less deprived 40-50%') THEN 'Middle group'
         WHEN norm IN ('Less deprived 30-40%', 'Less deprived 20-30%') THEN 'Less deprived 20-40%'
         WHEN norm IN ('Less deprived 10-20%', 'Least deprived 10%') THEN 'Least deprived 20%' END AS imd_band
FROM (SELECT imd04_decile, upper(substr(trim(imd04_decile), 1, 1)) || lower(substr(trim(imd04_decile), 2)) AS norm
      FROM (SELECT DISTINCT imd04_decile FROM apc_episodes))
"""


def deprivation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct deprivation decile text with its band."""
    codes = Sources(spark, data_dir).apc_episodes.select("imd04_decile").distinct()
    return codes.select("imd04_decile", _deprivation_band(F.col("imd04_decile")).alias("imd_band"))


# Cleaned episodes (sentinel dates nulled, admission codes recoded, transfer pattern, filled admission date,
# validity and duration); the episode SQL below builds on it.
_CLEAN_EPISODES_CTE = r"""
coded AS (
    SELECT epikey, fyear, study_id, procode3, provspnops, epiorder, epistat, dismeth, startage,
        CASE WHEN epistart IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epistart END AS epistart,
        CASE WHEN epiend IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epiend END AS epiend,
        CASE WHEN admidate IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE admidate END AS admidate,
        CASE WHEN disdate IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE disdate END AS disdate,
        CASE WHEN admimeth IN ('98', '99') THEN NULL ELSE TRY_CAST(CASE admimeth WHEN '2A' THEN '66' WHEN '2B' THEN '67'
             WHEN '2C' THEN '68' WHEN '2D' THEN '69' ELSE admimeth END AS INTEGER) END AS admimeth,
        CASE WHEN admisorc IN ('98', '99') THEN NULL ELSE TRY_CAST(admisorc AS INTEGER) END AS admisorc,
        CASE WHEN disdest IN ('98', '99') THEN NULL ELSE TRY_CAST(disdest AS INTEGER) END AS disdest
    FROM apc_episodes),
flags AS (
    SELECT *, coalesce(admisorc IN (51, 52, 53), false) AS t_src, coalesce(admimeth IN (67, 81), false) AS t_meth,
        coalesce(disdest IN (51, 52, 53), false) AS t_dst
    FROM coded),
clean AS (
    SELECT * EXCLUDE (t_src, t_meth, t_dst),
        CASE WHEN NOT t_src AND t_dst AND NOT t_meth THEN 1 WHEN (t_src OR t_meth) AND t_dst THEN 2
             WHEN (t_src OR t_meth) AND NOT t_dst THEN 3 ELSE 0 END AS transit,
        coalesce(admidate, CASE WHEN epiorder = 1 AND NOT t_meth AND NOT t_src THEN epistart END) AS admidate_filled,
        (study_id IS NOT NULL AND admidate IS NOT NULL AND procode3 IS NOT NULL AND epikey IS NOT NULL
         AND epistart IS NOT NULL AND epiend IS NOT NULL) AND epistat = 3 AS epi_valid,
        CAST(date_diff('day', epistart, epiend) AS INTEGER) AS epidur
    FROM flags)"""

# The same without exact repeats: rows whose every column is equal once sentinel dates and unknown codes are NULL.
_DISTINCT_EPISODES_CTE = _CLEAN_EPISODES_CTE.replace("FROM apc_episodes)", r"""FROM (SELECT DISTINCT * FROM (
        SELECT COLUMNS(lambda c: c NOT LIKE 'opdate%'
                AND c NOT IN ('admimeth', 'admisorc', 'disdest', 'epistart', 'epiend', 'admidate', 'disdate', 'elecdate')),
            CASE WHEN admimeth NOT IN ('98', '99') THEN admimeth END AS admimeth,
            CASE WHEN admisorc NOT IN ('98', '99') THEN admisorc END AS admisorc,
            CASE WHEN disdest NOT IN ('98', '99') THEN disdest END AS disdest,
            CASE WHEN COLUMNS('epistart|epiend|admidate|disdate|elecdate|opdate.*') NOT IN
                (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15')
                THEN COLUMNS('epistart|epiend|admidate|disdate|elecdate|opdate.*') END AS "\0"
        FROM apc_episodes)))""")

# Spells per (patient, provider): position of each row and of the row that opened its spell.
_SPELLS_CTE = _DISTINCT_EPISODES_CTE + r""",
spell_base AS (
    SELECT epikey, fyear, study_id, procode3, epistart, epiend, epiorder, transit, admidate, admidate_filled,
        dismeth, disdate, disdest, admimeth, admisorc, epi_valid
    FROM clean WHERE length(study_id) < 12),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY study_id, procode3 ORDER BY epistart NULLS LAST, epiend NULLS LAST,
        epiorder NULLS LAST, transit NULLS LAST, epikey NULLS LAST, fyear NULLS LAST, admidate NULLS LAST, disdate NULLS LAST,
        dismeth NULLS LAST, disdest NULLS LAST, admimeth NULLS LAST, admisorc NULLS LAST, epi_valid NULLS LAST) AS pos
    FROM spell_base),
valid_rows AS (
    SELECT *, lag(admidate) OVER w AS p_adm, lag(epistart) OVER w AS p_start, lag(dismeth) OVER w AS p_dm,
        lag(epiend) OVER w AS p_end, row_number() OVER w AS vn
    FROM positioned WHERE epi_valid WINDOW w AS (PARTITION BY study_id, procode3 ORDER BY pos)),
opened AS (
    SELECT *, vn = 1 OR NOT coalesce(admidate = p_adm OR epistart = p_start OR (p_dm IN ('8', '9') AND epistart = p_end), false) AS opens
    FROM valid_rows),
spell_ids AS (
    SELECT study_id, procode3, pos,
        CAST(max(CASE WHEN opens THEN pos END) OVER (PARTITION BY study_id, procode3 ORDER BY pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_id
    FROM opened),
spelled AS (
    SELECT p.*, s.spell_id FROM positioned p LEFT JOIN spell_ids s USING (study_id, procode3, pos))"""

# One row per spell: opening row, last row, episode count and latest end.
_SPELL_SUMMARY_CTE = _SPELLS_CTE + r""",
spell_agg AS (
    SELECT study_id, procode3, spell_id, count(*) AS n_episodes, max(pos) AS last_pos, max(epiend) AS max_epiend
    FROM spelled WHERE spell_id IS NOT NULL GROUP BY study_id, procode3, spell_id),
spell_summary AS (
    SELECT a.study_id, a.procode3, a.spell_id, o.epikey AS first_epikey, o.admidate_filled, o.admimeth, o.admisorc,
        a.n_episodes, l.disdate, l.disdest, l.dismeth, a.max_epiend, o.fyear AS first_fyear
    FROM spell_agg a
    JOIN spelled o ON o.study_id = a.study_id AND o.procode3 = a.procode3 AND o.pos = a.spell_id
    JOIN spelled l ON l.study_id = a.study_id AND l.procode3 = a.procode3 AND l.pos = a.last_pos)"""

# Continuous inpatient spells: spells chained by transfers within three days, one row per chain.
_CIPS_CTE = _SPELL_SUMMARY_CTE + r""",
chain_pos AS (
    SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY admidate_filled NULLS LAST, max_epiend NULLS LAST,
        procode3 NULLS LAST, spell_id NULLS LAST) AS cpos
    FROM spell_summary),
chain_prev AS (
    SELECT *, lag(disdate) OVER w AS p_dis, lag(disdest) OVER w AS p_dest
    FROM chain_pos WINDOW w AS (PARTITION BY study_id ORDER BY cpos)),
chain_open AS (
    SELECT *, cpos = 1 OR NOT coalesce(date_diff('day', p_dis, admidate_filled) <= 3
        AND (coalesce(p_dest IN (51, 52, 53), false) OR coalesce(admisorc IN (51, 52, 53), false)
             OR coalesce(admimeth IN (67, 81), false)), false) AS opens
    FROM chain_prev),
chained AS (
    SELECT *, CAST(max(CASE WHEN opens THEN cpos END) OVER (PARTITION BY study_id ORDER BY cpos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS cips_id
    FROM chain_open),
chain_agg AS (
    SELECT study_id, cips_id, count(*) AS n_spells, max(cpos) AS last_cpos, max(disdate) AS disdate
    FROM chained GROUP BY study_id, cips_id),
cips AS (
    SELECT a.study_id, a.cips_id, f.admidate_filled AS admidate, f.procode3 AS first_procode3, l.procode3 AS last_procode3,
        a.n_spells, a.disdate, f.first_epikey, f.first_fyear
    FROM chain_agg a
    JOIN chained f ON f.study_id = a.study_id AND f.cpos = a.cips_id
    JOIN chained l ON l.study_id = a.study_id AND l.cpos = a.last_cpos)"""

# Cleaned episode rows, repeats kept.
EPISODE_CLEAN_LOAD_SQL = f"""
WITH {_CLEAN_EPISODES_CTE}
SELECT epikey, fyear, study_id, procode3, epistart, epiend, admidate, disdate, admimeth, admisorc, disdest, transit,
    admidate_filled, epi_valid, epidur, epidur < 0 AS epi_bad
FROM clean
"""


def episode_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw episodes and write them partitioned by financial year; returns the written table."""
    out_dir = out_dir or new_run_dir(spark, "clean_episodes")
    clean = ep.clean_episodes(Sources(spark, data_dir).apc_episodes)
    written = write_stage(clean, out_dir, partition_by=["fyear"])
    return written.select(*ep.CLEAN_COLUMNS)


# Episode rows with the fourteen quality flags and their NULL-propagating sum rq; shared by the SQL below.
_SCORED_EPISODES_CTE = r"""
scored AS (
    SELECT *, rq1 + rq2 + rq3 + rq4 + rq5 + rq6 + rq7 + rq8 + rq9 + rq10 + rq11 + rq12 + rq13 + rq14 AS rq FROM (
        SELECT epikey, fyear, study_id, procode3, epistart, epiend, startage,
            (study_id IS NOT NULL AND admidate IS NOT NULL AND procode3 IS NOT NULL AND epikey IS NOT NULL
             AND epistart IS NOT NULL AND epiend IS NOT NULL) AND epistat = 3 AS epi_valid,
            CAST(admimeth_c IS NULL AS INTEGER) AS rq1, CAST(admisorc_c IS NULL AS INTEGER) AS rq2,
            CAST(disdest_c IS NULL AS INTEGER) AS rq3,
            CASE WHEN startage IS NULL OR NOT (startage > 18 AND startage < 105) THEN 1 ELSE 0 END AS rq4,
            CASE WHEN admidate IS NULL OR NOT (admidate > DATE '1998-01-01' AND admidate < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq5, CASE WHEN disdate IS NULL OR NOT (disdate > DATE '1998-01-01' AND disdate < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq6,
            CASE WHEN epistart IS NULL OR NOT (epistart > DATE '1998-01-01' AND epistart < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq7, CASE WHEN epiend IS NULL OR NOT (epiend > DATE '1998-01-01' AND epiend < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq8,
            CAST(NOT (mainspef = '110' OR tretspef = '110') AS INTEGER) AS rq9,
            CAST(opertn_01 IN ('', '-') AS INTEGER) AS rq10,
            CAST(diag_01 = '' AS INTEGER) AS rq11, CAST(diag_02 = '' AS INTEGER) AS rq12, CAST(diag_03 = '' AS INTEGER) AS rq13,
            CASE WHEN opdate_01 IS NULL OR NOT (opdate_01 > DATE '1998-01-01' AND opdate_01 < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq14
        FROM (SELECT * REPLACE (CASE WHEN epistart IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epistart END AS epistart, CASE WHEN epiend IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epiend END AS epiend, CASE WHEN admidate IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE admidate END AS admidate,
                                CASE WHEN disdate IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE disdate END AS disdate, CASE WHEN opdate_01 IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE opdate_01 END AS opdate_01),
                     CASE WHEN admimeth IN ('98', '99') THEN NULL ELSE TRY_CAST(CASE admimeth WHEN '2A' THEN '66' WHEN '2B' THEN '67' WHEN '2C' THEN '68' WHEN '2D' THEN '69' ELSE admimeth END AS INTEGER) END AS admimeth_c, CASE WHEN admisorc IN ('98', '99') THEN NULL ELSE TRY_CAST(admisorc AS INTEGER) END AS admisorc_c, CASE WHEN disdest IN ('98', '99') THEN NULL ELSE TRY_CAST(disdest AS INTEGER) END AS disdest_c
              FROM apc_episodes)))"""


# Quality flags and score per episode row.
EPISODE_ROW_QUALITY_SQL = f"""
WITH {_SCORED_EPISODES_CTE}
SELECT epikey, fyear, rq4, rq9, rq10, rq14, rq FROM scored
"""


def episode_row_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality flags and score per episode row."""
    return Study(spark, data_dir).episodes.scored.select("epikey", "fyear", "rq4", "rq9", "rq10", "rq14", "rq")


# Best-quality copy per patient, provider, start and end.
EPISODE_BEST_COPY_SQL = f"""
WITH {_SCORED_EPISODES_CTE}
SELECT study_id, procode3, epistart, epiend, epikey, fyear, rq FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id, procode3, epistart, epiend ORDER BY rq NULLS LAST, epikey, fyear,
            NOT coalesce(epi_valid, false), startage NULLS LAST) AS rn
    FROM scored WHERE length(study_id) < 12)
WHERE rn = 1
"""


def episode_best_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-quality copy per (study_id, procode3, epistart, epiend)."""
    return Study(spark, data_dir).episodes.best().select("study_id", "procode3", "epistart", "epiend", "epikey", "fyear", "rq")


# Code groups hit per episode.
EPISODE_CODE_TAGS_SQL = r"""
WITH prefixes AS (SELECT DISTINCT family, group_name, trim(code_prefix) AS prefix FROM code_groups WHERE trim(code_prefix) <> ''),
codes AS (
    SELECT DISTINCT epikey, fyear, kind, left(trim(code), 4) AS code FROM (
        SELECT epikey, fyear, 'diag' AS kind, unnest([diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20]) AS code FROM apc_episodes
        UNION ALL
        SELECT epikey, fyear, 'proc' AS kind, unnest([opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24]) AS code FROM apc_episodes)
    WHERE code IS NOT NULL AND left(trim(code), 4) NOT IN ('', '-', '&', '.')),
tags AS (
    SELECT DISTINCT epikey, fyear, family, group_name FROM codes JOIN prefixes
    ON starts_with(codes.code, prefixes.prefix)
       AND ((codes.kind = 'diag' AND prefixes.family IN ('comorbidity', 'frailty', 'complication'))
            OR (codes.kind = 'proc' AND prefixes.family = 'procedure')))
SELECT * FROM tags
"""


def episode_code_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code groups hit per episode."""
    m = Study(spark, data_dir).episodes
    return ep.episode_tags(m.clean, m.prefixes)


# Minimal trimmed prefixes per code group.
CODE_LIST_NORMALISE_SQL = r"""
WITH p AS (SELECT DISTINCT family, group_name, trim(code_prefix) AS code_prefix FROM code_groups WHERE trim(code_prefix) <> '')
SELECT a.family, a.group_name, a.code_prefix FROM p a
WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.family = a.family AND b.group_name = a.group_name
                  AND b.code_prefix <> a.code_prefix AND starts_with(a.code_prefix, b.code_prefix))
"""


def code_list_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal trimmed prefixes per code group."""
    return normalise_prefixes(Sources(spark, data_dir).code_groups)


# Joint replacement type per episode.
JOINT_REPLACEMENT_TYPE_SQL = r"""
WITH prefixes AS (SELECT DISTINCT family, group_name, trim(code_prefix) AS prefix FROM code_groups WHERE trim(code_prefix) <> ''),
codes AS (
    SELECT DISTINCT epikey, fyear, kind, left(trim(code), 4) AS code FROM (
        SELECT epikey, fyear, 'diag' AS kind, unnest([diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20]) AS code FROM apc_episodes
        UNION ALL
        SELECT epikey, fyear, 'proc' AS kind, unnest([opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24]) AS code FROM apc_episodes)
    WHERE code IS NOT NULL AND left(trim(code), 4) NOT IN ('', '-', '&', '.')),
tags AS (
    SELECT DISTINCT epikey, fyear, family, group_name FROM codes JOIN prefixes
    ON starts_with(codes.code, prefixes.prefix)
       AND ((codes.kind = 'diag' AND prefixes.family IN ('comorbidity', 'frailty', 'complication'))
            OR (codes.kind = 'proc' AND prefixes.family = 'procedure'))),
jr AS (
    SELECT epikey, fyear, CASE WHEN bool_or(group_name = 'hip_primary') THEN 1 WHEN bool_or(group_name = 'knee_primary') THEN 3
        WHEN bool_or(group_name = 'hip_revision') THEN 2 WHEN bool_or(group_name = 'knee_revision') THEN 4 ELSE 0 END AS jr
    FROM tags WHERE family = 'procedure' GROUP BY epikey, fyear)
SELECT epikey, fyear, jr, CASE jr WHEN 1 THEN 'Primary hip' WHEN 2 THEN 'Revision hip' WHEN 3 THEN 'Primary knee'
    WHEN 4 THEN 'Revision knee' ELSE 'None' END AS jr_label FROM jr
"""


def joint_replacement_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint replacement type per episode with a procedure group."""
    return Study(spark, data_dir).episodes.jr()


# Operated side from the last laterality code.
EPISODE_LATERALITY_SQL = r"""
SELECT DISTINCT epikey, fyear, side FROM (SELECT epikey, fyear, COALESCE(CASE trim(opertn_24) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_23) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_22) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_21) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_20) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_19) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_18) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_17) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_16) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_15) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_14) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_13) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_12) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_11) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_10) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_09) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_08) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_07) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_06) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_05) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_04) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_03) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_02) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END, CASE trim(opertn_01) WHEN 'Z941' THEN 'bilateral' WHEN 'Z942' THEN 'right' WHEN 'Z943' THEN 'left' WHEN 'Z944' THEN 'unilateral' WHEN 'Z948' THEN 'other' WHEN 'Z949' THEN 'unspecified' WHEN 'Z94' THEN 'unspecified' END) AS side FROM apc_episodes) WHERE side IS NOT NULL
"""


def episode_laterality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operated side per episode from laterality codes."""
    return ep.laterality(Sources(spark, data_dir).apc_episodes)


# Code-group history of linkable episodes, the replacement cohort (jr 1-4) and its look-back and look-forward
# groups; shared by the episode SQL below.
_REPLACEMENT_HISTORY_CTE = r"""
prefixes AS (SELECT DISTINCT family, group_name, trim(code_prefix) AS prefix FROM code_groups WHERE trim(code_prefix) <> ''),
hist AS (
    SELECT epikey, fyear, study_id, epistart, diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 FROM (
        SELECT * REPLACE (CASE WHEN epistart IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epistart END AS epistart) FROM apc_episodes)
    WHERE length(study_id) < 12 AND epistart IS NOT NULL),
hist_tags AS (
    SELECT DISTINCT study_id, h_day, family, group_name FROM (
        SELECT DISTINCT study_id, epistart AS h_day, left(trim(code), 4) AS code
        FROM (SELECT study_id, epistart, unnest([diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20]) AS code FROM hist)
        WHERE code IS NOT NULL AND left(trim(code), 4) NOT IN ('', '-', '&', '.')) c
    JOIN prefixes ON starts_with(c.code, prefixes.prefix)
    WHERE family IN ('comorbidity', 'frailty', 'complication')),
proc_groups AS (
    SELECT DISTINCT epikey, fyear, group_name FROM (
        SELECT DISTINCT epikey, fyear, left(trim(code), 4) AS code
        FROM (SELECT epikey, fyear, unnest([opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24]) AS code FROM apc_episodes)
        WHERE code IS NOT NULL AND left(trim(code), 4) NOT IN ('', '-', '&', '.')) c
    JOIN prefixes ON starts_with(c.code, prefixes.prefix) AND prefixes.family = 'procedure'),
replacement AS (
    SELECT epikey, fyear FROM proc_groups GROUP BY epikey, fyear
    HAVING bool_or(group_name IN ('hip_primary', 'knee_primary', 'hip_revision', 'knee_revision'))),
cohort AS (SELECT DISTINCT h.epikey, h.fyear, h.study_id, h.epistart FROM hist h JOIN replacement USING (epikey, fyear)),
lookback AS (
    SELECT DISTINCT c.epikey, c.fyear, t.group_name FROM cohort c JOIN hist_tags t
    ON c.study_id = t.study_id AND t.h_day BETWEEN c.epistart - 1826 AND c.epistart
    WHERE t.family IN ('comorbidity', 'frailty')),
lookforward AS (
    SELECT DISTINCT c.epikey, c.fyear, t.group_name FROM cohort c JOIN hist_tags t
    ON c.study_id = t.study_id AND t.h_day BETWEEN c.epistart AND c.epistart + 90
    WHERE t.family = 'complication')"""

# The history plus the weighted comorbidity score per cohort episode.
_COMORBIDITY_INDEX_CTE = _REPLACEMENT_HISTORY_CTE + r""",
weights AS (SELECT group_name, max(weight) AS weight FROM code_groups WHERE family = 'comorbidity' GROUP BY group_name),
scores AS (
    SELECT l.epikey, l.fyear,
        sum(CASE WHEN l.group_name = 'cm11' AND EXISTS (SELECT 1 FROM lookback m WHERE m.epikey = l.epikey
                 AND m.fyear = l.fyear AND m.group_name = 'cm15') THEN 0 ELSE w.weight END) AS s
    FROM lookback l JOIN weights w ON l.group_name = w.group_name GROUP BY l.epikey, l.fyear)"""

# Comorbidity and frailty groups in the five years before each replacement episode.
LOOKBACK_COMORBIDITY_SQL = f"""
WITH {_REPLACEMENT_HISTORY_CTE}
SELECT * FROM lookback
"""


def lookback_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comorbidity and frailty groups in the five years before each replacement episode."""
    return Study(spark, data_dir).episodes.lookback()


# Complication groups in the 90 days after each replacement episode.
LOOKFORWARD_COMPLICATIONS_SQL = f"""
WITH {_REPLACEMENT_HISTORY_CTE}
SELECT * FROM lookforward
"""


def lookforward_complications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complication groups in the 90 days after each replacement episode."""
    return Study(spark, data_dir).episodes.lookforward()


# Weighted comorbidity index and band per replacement episode.
WEIGHTED_COMORBIDITY_INDEX_SQL = f"""
WITH {_COMORBIDITY_INDEX_CTE}
SELECT c.epikey, c.fyear, CAST(greatest(coalesce(s, 0), 0) AS INTEGER) AS cci,
    CASE WHEN greatest(coalesce(s, 0), 0) = 0 THEN '0' ELSE '1+' END AS cci_band
FROM (SELECT DISTINCT epikey, fyear FROM cohort) c LEFT JOIN scores USING (epikey, fyear)
"""


def weighted_comorbidity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted comorbidity index and band per replacement episode."""
    return Study(spark, data_dir).episodes.index()


# Any complication code in the year after each replacement episode (the default window).
CUSTOM_CODE_WINDOW_SQL = r"""
WITH prefixes AS (SELECT DISTINCT family, group_name, trim(code_prefix) AS prefix FROM code_groups WHERE trim(code_prefix) <> ''),
hist AS (
    SELECT epikey, fyear, study_id, epistart, diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 FROM (
        SELECT * REPLACE (CASE WHEN epistart IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epistart END AS epistart) FROM apc_episodes)
    WHERE length(study_id) < 12 AND epistart IS NOT NULL),
hist_tags AS (
    SELECT DISTINCT study_id, h_day, family, group_name FROM (
        SELECT DISTINCT study_id, epistart AS h_day, left(trim(code), 4) AS code
        FROM (SELECT study_id, epistart, unnest([diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20]) AS code FROM hist)
        WHERE code IS NOT NULL AND left(trim(code), 4) NOT IN ('', '-', '&', '.')) c
    JOIN prefixes ON starts_with(c.code, prefixes.prefix)
    WHERE family IN ('comorbidity', 'frailty', 'complication')),
proc_groups AS (
    SELECT DISTINCT epikey, fyear, group_name FROM (
        SELECT DISTINCT epikey, fyear, left(trim(code), 4) AS code
        FROM (SELECT epikey, fyear, unnest([opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24]) AS code FROM apc_episodes)
        WHERE code IS NOT NULL AND left(trim(code), 4) NOT IN ('', '-', '&', '.')) c
    JOIN prefixes ON starts_with(c.code, prefixes.prefix) AND prefixes.family = 'procedure'),
replacement AS (
    SELECT epikey, fyear FROM proc_groups GROUP BY epikey, fyear
    HAVING bool_or(group_name IN ('hip_primary', 'knee_primary', 'hip_revision', 'knee_revision'))),
cohort AS (SELECT DISTINCT h.epikey, h.fyear, h.study_id, h.epistart FROM hist h JOIN replacement USING (epikey, fyear)),
lookback AS (
    SELECT DISTINCT c.epikey, c.fyear, t.group_name FROM cohort c JOIN hist_tags t
    ON c.study_id = t.study_id AND t.h_day BETWEEN c.epistart - 1826 AND c.epistart
    WHERE t.family IN ('comorbidity', 'frailty'))
SELECT DISTINCT c.epikey, c.fyear, 'cx_any' AS group_name FROM cohort c JOIN hist_tags t
ON c.study_id = t.study_id AND t.h_day BETWEEN c.epistart AND c.epistart + 365
WHERE t.family = 'complication'
"""


def custom_code_window(
    spark: SparkSession, data_dir: str,
    groups: Mapping[str, Sequence[str]] | None = None, before: int = 0, after: int = 365,
) -> DataFrame:
    """User-given diagnosis groups found in each replacement patient's episodes within a window.

    Default: one group 'cx_any' holding every complication prefix of the code groups, 0 days before and
    365 days after.
    """
    m = Study(spark, data_dir).episodes
    if groups is None:
        table = normalise_prefixes(
            m.code_groups.filter(F.col("family") == "complication").select(
                F.lit("diag").alias("kind"), F.lit("custom").alias("family"), F.lit("cx_any").alias("group_name"), "code_prefix"
            ),
            ["kind", "family", "group_name"],
        )
    else:
        table = groups_table(spark, groups, "custom")
    return m.custom_window(table, before, after)


# One row per coded diagnosis or procedure position.
EPISODE_UNPIVOT_CODES_SQL = r"""
SELECT epikey, fyear, kind, pos, trim(code) AS code FROM (
    SELECT epikey, fyear, 'diag' AS kind, CAST(generate_subscripts(codes, 1) AS INTEGER) AS pos, unnest(codes) AS code
    FROM (SELECT epikey, fyear, [diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20] AS codes FROM apc_episodes)
    UNION ALL
    SELECT epikey, fyear, 'proc' AS kind, CAST(generate_subscripts(codes, 1) AS INTEGER) AS pos, unnest(codes) AS code
    FROM (SELECT epikey, fyear, [opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24] AS codes FROM apc_episodes))
WHERE code IS NOT NULL AND trim(code) <> ''
"""


def episode_unpivot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per coded diagnosis or procedure position."""
    return ep.unpivot_codes(Sources(spark, data_dir).apc_episodes)


# Spell id per linkable episode.
EPISODE_SPELLS_SQL = f"""
WITH {_SPELLS_CTE}
SELECT epikey, fyear, study_id, procode3, spell_id FROM spelled
"""


def episode_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital spell id per linkable episode."""
    return Study(spark, data_dir).episodes.spells().select("epikey", "fyear", "study_id", "procode3", "spell_id")


SPELL_SUMMARY_COLS = [
    "study_id", "procode3", "spell_id", "first_epikey", "admidate_filled", "admimeth", "admisorc",
    "n_episodes", "disdate", "disdest", "dismeth", "max_epiend",
]


# One row per spell.
SPELL_SUMMARY_SQL = f"""
WITH {_SPELL_SUMMARY_CTE}
SELECT study_id, procode3, spell_id, first_epikey, admidate_filled, admimeth, admisorc, n_episodes, disdate, disdest,
    dismeth, max_epiend
FROM spell_summary
"""


def spell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per spell: opening episode, count, last discharge, latest end."""
    return Study(spark, data_dir).episodes.spell_summary().select(*SPELL_SUMMARY_COLS)


# One row per continuous inpatient spell.
CONTINUOUS_INPATIENT_SPELLS_SQL = f"""
WITH {_CIPS_CTE}
SELECT study_id, cips_id, admidate, first_procode3, last_procode3, n_spells, disdate FROM cips
"""


def continuous_inpatient_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of spells joined by transfers, one row per chain."""
    return Study(spark, data_dir).episodes.cips().select(
        "study_id", "cips_id", "admidate", "first_procode3", "last_procode3", "n_spells", "disdate"
    )


# Spells by provider spell number and admission date, chains by a two-day gap and transfer admission.
SPELLS_SIMPLE_RULE_SQL = f"""
WITH {_DISTINCT_EPISODES_CTE},
base AS (SELECT epikey, fyear, study_id, provspnops, procode3, admidate, epistart, disdate, admimeth
         FROM clean WHERE length(study_id) < 12),
ordered AS (
    SELECT *, row_number() OVER w AS pos, lag(provspnops) OVER w AS p_sp, lag(procode3) OVER w AS p_pc, lag(admidate) OVER w AS p_adm
    FROM base WINDOW w AS (PARTITION BY study_id ORDER BY admidate NULLS LAST, epistart NULLS LAST, epikey NULLS LAST, fyear NULLS LAST,
        procode3 NULLS LAST, provspnops NULLS LAST, disdate NULLS LAST, admimeth NULLS LAST)),
rows AS (
    SELECT *, CAST(sum(CASE WHEN pos = 1 OR NOT coalesce(provspnops = p_sp AND procode3 = p_pc AND admidate = p_adm, false) THEN 1 ELSE 0 END)
        OVER (PARTITION BY study_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no
    FROM ordered),
per_spell AS (
    SELECT r.study_id, r.spell_no, f.admidate AS s_adm, f.admimeth AS s_meth, r.spell_dis FROM (
        SELECT study_id, spell_no, min(pos) AS first_pos, max(disdate) AS spell_dis FROM rows GROUP BY study_id, spell_no) r
    JOIN rows f ON f.study_id = r.study_id AND f.pos = r.first_pos),
chains AS (
    SELECT study_id, spell_no, CAST(sum(CASE WHEN p_dis IS NULL AND spell_no = 1 THEN 1
            WHEN coalesce(date_diff('day', p_dis, s_adm) <= 2 AND s_meth = 81, false) THEN 0 ELSE 1 END)
        OVER (PARTITION BY study_id ORDER BY spell_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS chain_no
    FROM (SELECT *, lag(spell_dis) OVER (PARTITION BY study_id ORDER BY spell_no) AS p_dis FROM per_spell))
SELECT r.epikey, r.fyear, r.study_id, r.spell_no, c.chain_no FROM rows r JOIN chains c USING (study_id, spell_no)
"""


def spells_simple_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative spell and chain numbering by provider spell number and a two-day transfer gap."""
    return Study(spark, data_dir).episodes.spells_simple()


# Replacement episodes kept as best copies with jr, index, look-back and look-forward counts, chain dates and
# stay; shared by the working-table SQL below.
_WORKING_TABLE_CTE = _CIPS_CTE + ",\n" + _COMORBIDITY_INDEX_CTE + ",\n" + _SCORED_EPISODES_CTE + r""",
best AS (
    SELECT DISTINCT epikey, fyear FROM (
        SELECT *, row_number() OVER (PARTITION BY study_id, procode3, epistart, epiend ORDER BY rq NULLS LAST, epikey, fyear,
            NOT coalesce(epi_valid, false), startage NULLS LAST) AS rn
        FROM scored WHERE length(study_id) < 12)
    WHERE rn = 1),
jr AS (
    SELECT epikey, fyear, CASE WHEN bool_or(group_name = 'hip_primary') THEN 1 WHEN bool_or(group_name = 'knee_primary') THEN 3
        WHEN bool_or(group_name = 'hip_revision') THEN 2 WHEN bool_or(group_name = 'knee_revision') THEN 4 ELSE 0 END AS jr
    FROM proc_groups GROUP BY epikey, fyear),
base AS (
    SELECT epikey, fyear, study_id FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.epikey, c.fyear ORDER BY c.study_id, c.epistart) AS rn
        FROM cohort c JOIN best USING (epikey, fyear))
    WHERE rn = 1),
n_back AS (SELECT epikey, fyear, CAST(count(*) AS INTEGER) AS n FROM lookback GROUP BY epikey, fyear),
n_fwd AS (SELECT epikey, fyear, CAST(count(*) AS INTEGER) AS n FROM lookforward GROUP BY epikey, fyear),
chain_of AS (
    SELECT epikey, fyear, cips_admidate, cips_disdate FROM (
        SELECT first_epikey AS epikey, first_fyear AS fyear, admidate AS cips_admidate, disdate AS cips_disdate,
            row_number() OVER (PARTITION BY first_epikey, first_fyear ORDER BY admidate NULLS LAST, disdate NULLS LAST) AS rn
        FROM cips)
    WHERE rn = 1),
working AS (
    SELECT b.epikey, b.fyear, b.study_id, jr.jr, CAST(greatest(coalesce(sc.s, 0), 0) AS INTEGER) AS cci,
        coalesce(n_back.n, 0) AS n_lookback, coalesce(n_fwd.n, 0) AS n_complications, ch.cips_admidate, ch.cips_disdate,
        CASE WHEN abs(date_diff('day', ch.cips_admidate, ch.cips_disdate)) <= 365
             THEN CAST(abs(date_diff('day', ch.cips_admidate, ch.cips_disdate)) AS INTEGER) END AS los
    FROM base b
    LEFT JOIN jr USING (epikey, fyear)
    LEFT JOIN scores sc USING (epikey, fyear)
    LEFT JOIN n_back USING (epikey, fyear)
    LEFT JOIN n_fwd USING (epikey, fyear)
    LEFT JOIN chain_of ch USING (epikey, fyear))"""

# The analysis episode table.
EPISODE_WORKING_TABLE_SQL = f"""
WITH {_WORKING_TABLE_CTE}
SELECT * FROM working
"""


def episode_working_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the analysis episode table."""
    table = Study(spark, data_dir).working()
    return write_stage(table, out_dir) if out_dir else table


# Rows left after each exclusion step from raw episodes to the replacement cohort.
EPISODE_COHORT_ATTRITION_SQL = f"""
WITH {_REPLACEMENT_HISTORY_CTE},
{_SCORED_EPISODES_CTE},
best_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY study_id, procode3, epistart, epiend ORDER BY rq NULLS LAST, epikey, fyear,
            NOT coalesce(epi_valid, false), startage NULLS LAST) AS rn
        FROM scored WHERE length(study_id) < 12)
    WHERE rn = 1),
replacement_type AS (
    SELECT epikey, fyear, CASE WHEN bool_or(group_name = 'hip_primary') THEN 1 WHEN bool_or(group_name = 'knee_primary') THEN 3
        WHEN bool_or(group_name = 'hip_revision') THEN 2 WHEN bool_or(group_name = 'knee_revision') THEN 4 ELSE 0 END AS jr
    FROM proc_groups GROUP BY epikey, fyear),
later AS (
    SELECT count(*) AS s3, count_if(coalesce(jr BETWEEN 1 AND 4, false)) AS s4,
        count_if(coalesce(jr BETWEEN 1 AND 4, false) AND coalesce(epi_valid, false)) AS s5,
        count_if(coalesce(jr BETWEEN 1 AND 4, false) AND coalesce(epi_valid, false) AND coalesce(startage BETWEEN 18 AND 105, false)) AS s6
    FROM best_rows LEFT JOIN replacement_type USING (epikey, fyear)),
raw AS (SELECT count(*) AS s1, count_if(length(study_id) < 12) AS s2 FROM apc_episodes),
steps AS (
    SELECT 1 AS step, 'all rows' AS label, s1 AS remaining FROM raw
    UNION ALL SELECT 2, 'linkable patient id', s2 FROM raw
    UNION ALL SELECT 3, 'best copy per episode', s3 FROM later
    UNION ALL SELECT 4, 'joint replacement', s4 FROM later
    UNION ALL SELECT 5, 'valid episode', s5 FROM later
    UNION ALL SELECT 6, 'age 18 to 105', s6 FROM later)
SELECT step, label, CAST(remaining AS BIGINT) AS remaining,
    CAST(coalesce(lag(remaining) OVER (ORDER BY step) - remaining, 0) AS BIGINT) AS excluded
FROM steps
"""


def episode_cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each exclusion step to the replacement cohort."""
    return ep.cohort_attrition(Study(spark, data_dir).episodes)


# Chains of the same patient admitted in the 90 days from each chain's admission.
CIPS_IN_NEXT_90_DAYS_SQL = f"""
WITH {_CIPS_CTE}
SELECT a.study_id, a.cips_id, CAST(count(DISTINCT b.cips_id) AS BIGINT) AS n_cips_90d
FROM cips a LEFT JOIN cips b ON b.study_id = a.study_id
    AND ((a.admidate IS NULL AND b.admidate IS NULL)
         OR (b.admidate BETWEEN a.admidate AND a.admidate + INTERVAL 90 DAY))
GROUP BY a.study_id, a.cips_id
"""


def cips_in_next_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains admitted in the 90 days from each chain's admission."""
    return ep.distinct_in_window(Study(spark, data_dir).episodes.cips(), 90)


# Days in hospital within 90 days of each replacement admission, stays clipped at the window end.
HOSPITAL_DAYS_90D_SQL = f"""
WITH {_WORKING_TABLE_CTE}
SELECT w.epikey, w.fyear, CAST(coalesce(sum(greatest(0, date_diff('day', c.admidate, least(c.disdate, w.cips_admidate + 90)))), 0) AS INTEGER) AS days_90d
FROM (SELECT DISTINCT epikey, fyear, study_id, cips_admidate FROM working WHERE cips_admidate IS NOT NULL) w
LEFT JOIN cips c ON c.study_id = w.study_id AND c.admidate BETWEEN w.cips_admidate AND w.cips_admidate + 90
GROUP BY w.epikey, w.fyear
"""


def hospital_days_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days in hospital within 90 days of each replacement admission."""
    m = Study(spark, data_dir).episodes
    return ep.hospital_days(m.working_table(), m.cips(), 90)


# Chains admitted within 30 and 90 days after each replacement stay's discharge.
READMISSION_AFTER_REPLACEMENT_SQL = f"""
WITH {_WORKING_TABLE_CTE}
SELECT w.epikey, w.fyear,
    CAST(coalesce(count_if(date_diff('day', w.cips_disdate, c.admidate) <= 30), 0) AS BIGINT) AS n30,
    CAST(coalesce(count_if(date_diff('day', w.cips_disdate, c.admidate) <= 90), 0) AS BIGINT) AS n90
FROM (SELECT DISTINCT epikey, fyear, study_id, cips_disdate FROM working WHERE cips_disdate IS NOT NULL) w
LEFT JOIN cips c ON c.study_id = w.study_id AND c.admidate BETWEEN w.cips_disdate + 1 AND w.cips_disdate + 90
GROUP BY w.epikey, w.fyear
"""


def readmission_after_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains admitted within 30 and 90 days of each replacement stay's discharge."""
    m = Study(spark, data_dir).episodes
    return ep.readmissions(m.working_table(), m.cips())


# Duplicate number per episode row.
EPISODE_DUPLICATE_NUMBERS_SQL = r"""
WITH scored AS (
    SELECT *, rq1 + rq2 + rq3 + rq4 + rq5 + rq6 + rq7 + rq8 + rq9 + rq10 + rq11 + rq12 + rq13 + rq14 AS rq FROM (
        SELECT epikey, fyear, study_id, procode3, epistart, epiend,
            CAST(admimeth_c IS NULL AS INTEGER) AS rq1, CAST(admisorc_c IS NULL AS INTEGER) AS rq2,
            CAST(disdest_c IS NULL AS INTEGER) AS rq3,
            CASE WHEN startage IS NULL OR NOT (startage > 18 AND startage < 105) THEN 1 ELSE 0 END AS rq4,
            CASE WHEN admidate IS NULL OR NOT (admidate > DATE '1998-01-01' AND admidate < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq5, CASE WHEN disdate IS NULL OR NOT (disdate > DATE '1998-01-01' AND disdate < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq6,
            CASE WHEN epistart IS NULL OR NOT (epistart > DATE '1998-01-01' AND epistart < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq7, CASE WHEN epiend IS NULL OR NOT (epiend > DATE '1998-01-01' AND epiend < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq8,
            CAST(NOT (mainspef = '110' OR tretspef = '110') AS INTEGER) AS rq9,
            CAST(opertn_01 IN ('', '-') AS INTEGER) AS rq10,
            CAST(diag_01 = '' AS INTEGER) AS rq11, CAST(diag_02 = '' AS INTEGER) AS rq12, CAST(diag_03 = '' AS INTEGER) AS rq13,
            CASE WHEN opdate_01 IS NULL OR NOT (opdate_01 > DATE '1998-01-01' AND opdate_01 < DATE '2022-01-01') THEN 1 ELSE 0 END AS rq14
        FROM (SELECT * REPLACE (CASE WHEN epistart IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epistart END AS epistart, CASE WHEN epiend IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE epiend END AS epiend, CASE WHEN admidate IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE admidate END AS admidate,
                                CASE WHEN disdate IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE disdate END AS disdate, CASE WHEN opdate_01 IN (DATE '1800-01-01', DATE '1801-01-01', DATE '1600-01-01', DATE '1582-10-15') THEN NULL ELSE opdate_01 END AS opdate_01),
                     CASE WHEN admimeth IN ('98', '99') THEN NULL ELSE TRY_CAST(CASE admimeth WHEN '2A' THEN '66' WHEN '2B' THEN '67' WHEN '2C' THEN '68' WHEN '2D' THEN '69' ELSE admimeth END AS INTEGER) END AS admimeth_c, CASE WHEN admisorc IN ('98', '99') THEN NULL ELSE TRY_CAST(admisorc AS INTEGER) END AS admisorc_c, CASE WHEN disdest IN ('98', '99') THEN NULL ELSE TRY_CAST(disdest AS INTEGER) END AS disdest_c
              FROM apc_episodes)))
SELECT epikey, fyear, CAST(row_number() OVER (PARTITION BY study_id, epistart, procode3 ORDER BY epikey, fyear, rq NULLS LAST) AS INTEGER) AS dup_no
FROM scored WHERE length(study_id) < 12
"""


def episode_duplicate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate number per episode row within (study_id, epistart, procode3)."""
    return ep.duplicate_numbers(Study(spark, data_dir).episodes.scored)


# Spells and spells without a discharge date per provider.
MISSING_DISCHARGE_COUNT_SQL = f"""
WITH {_SPELL_SUMMARY_CTE}
SELECT procode3, count(*) AS spells, count_if(disdate IS NULL) AS no_discharge FROM spell_summary GROUP BY procode3
"""


def missing_discharge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells and spells without a discharge date per provider."""
    s = Study(spark, data_dir).episodes.spell_summary()
    return s.groupBy("procode3").agg(
        F.count(F.lit(1)).cast("long").alias("spells"),
        F.count_if(F.col("disdate").isNull()).cast("long").alias("no_discharge"),
    )


def episode_year_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the years that are not complete yet, each on its own, and report the counts per year."""
    out_dir = out_dir or new_run_dir(spark, "clean_episodes_by_year")
    raw = Sources(spark, data_dir).apc_episodes
    load_years(spark, raw, out_dir)
    return year_counts(spark, out_dir)


def schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose type differs between the yearly episode extracts, found before they are appended.

    Each financial year is one extract.  A text reader types each column from that file's values alone,
    so e.g. admission codes that are all digits in one year but hold '2A' in another come out as int and
    string.  Reports every such column with the years holding each type.
    """
    raw = Sources(spark, data_dir).table("apc_episodes")
    typed = types_by_part(raw, "fyear")
    return type_conflicts(typed, "fyear").withColumnRenamed("parts", "years").withColumnRenamed("n_parts", "n_years")


# ------------------------------------------------------------------------------------------ other sources

# Best death record per linkable patient.
DEATH_RECORDS_CLEAN_SQL = r"""
SELECT study_id, dod, match_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY
        CASE match_rank WHEN 1 THEN 1 WHEN 8 THEN 2 WHEN 0 THEN 3 ELSE 4 END, dod NULLS LAST, death_id) AS rn
    FROM (SELECT DISTINCT * FROM death_records WHERE length(study_id) < 12))
WHERE rn = 1
"""


def death_records_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one death record per linkable patient (study_id unique, checked after writing)."""
    out_dir = out_dir or new_run_dir(spark, "deaths")
    written = write_stage(clean_deaths(Sources(spark, data_dir).death_records), out_dir)
    report = key_report(written, ["study_id"], "deaths").first()
    if not report["is_key"]:
        raise AssertionError(f"study_id not unique in the death table: {report['duplicated']} repeated ids")
    return written.select("study_id", "dod", "match_rank")


# Distinct death rows.
DEATH_EXACT_DEDUP_SQL = r"""
SELECT DISTINCT * FROM death_records
"""


def death_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rows without exact repeats."""
    return Sources(spark, data_dir).death_records.distinct()


# Cleaned questionnaires.
PROM_RECORDS_CLEAN_SQL = r"""
WITH proms AS (
    SELECT *, CASE WHEN change >= 6 AND complete = '1' THEN 'Yes' WHEN change < 6 AND complete = '1' THEN 'No' ELSE '(Missing)' END AS mic01,
        coalesce(proms_proc_code IN ('HR', 'KR') AND complete = '1' AND q2_success IS NOT NULL AND q2_success <> 9, false) AS cca
    FROM (SELECT * REPLACE (CASE WHEN q1_completed_date BETWEEN DATE '2009-01-01' AND DATE '2022-07-01' THEN q1_completed_date END AS q1_completed_date),
                 CASE WHEN coalesce(q1_item_01 = 9, false) OR coalesce(q1_item_02 = 9, false) OR coalesce(q1_item_03 = 9, false) OR coalesce(q1_item_04 = 9, false) OR coalesce(q1_item_05 = 9, false) OR coalesce(q1_item_06 = 9, false) OR coalesce(q1_item_07 = 9, false) OR coalesce(q1_item_08 = 9, false) OR coalesce(q1_item_09 = 9, false) OR coalesce(q1_item_10 = 9, false) OR coalesce(q1_item_11 = 9, false) OR coalesce(q1_item_12 = 9, false) OR coalesce(q2_item_01 = 9, false) OR coalesce(q2_item_02 = 9, false) OR coalesce(q2_item_03 = 9, false) OR coalesce(q2_item_04 = 9, false) OR coalesce(q2_item_05 = 9, false) OR coalesce(q2_item_06 = 9, false) OR coalesce(q2_item_07 = 9, false) OR coalesce(q2_item_08 = 9, false) OR coalesce(q2_item_09 = 9, false) OR coalesce(q2_item_10 = 9, false) OR coalesce(q2_item_11 = 9, false) OR coalesce(q2_item_12 = 9, false) THEN '0' ELSE '1' END AS complete,
                 q2_score - q1_score AS change,
                 CASE WHEN q2_satisfaction < 4 THEN 'Yes' WHEN q2_satisfaction IN (4, 5) THEN 'No' ELSE '(Missing)' END AS satisfied,
                 CASE WHEN q2_success < 3 THEN 'Yes' WHEN q2_success IN (3, 4, 5) THEN 'No' ELSE '(Missing)' END AS success,
                 CASE WHEN q1_eq5d_health_scale <> 999 AND q2_eq5d_health_scale <> 999
                      THEN q2_eq5d_health_scale - q1_eq5d_health_scale END AS eq_vas_change
          FROM prom_records))
SELECT proms_serial_no, epikey, q1_completed_date, complete, cca, change, mic01, satisfied, success, eq_vas_change FROM proms
"""


def prom_records_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the cleaned questionnaire table."""
    out_dir = out_dir or new_run_dir(spark, "proms")
    written = write_stage(clean_proms(Sources(spark, data_dir).prom_records), out_dir)
    return written.select(
        "proms_serial_no", "epikey", "q1_completed_date", "complete", "cca", "change", "mic01", "satisfied", "success", "eq_vas_change"
    )


# Null counts per questionnaire column.
MISSINGNESS_PROFILE_SQL = r"""
WITH counted AS (SELECT count(COLUMNS(*)) FROM prom_records),
     total AS (SELECT count(*) AS rows FROM prom_records)
SELECT column_name, rows, rows - not_null AS nulls, not_null, 100.0 * (rows - not_null) / rows AS pct_null
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE not_null), total
"""


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null counts per questionnaire column."""
    return missingness(Sources(spark, data_dir).prom_records)


# Questionnaire counts by procedure.
PROM_COUNTS_SQL = r"""
WITH proms AS (
    SELECT *, CASE WHEN change >= 6 AND complete = '1' THEN 'Yes' WHEN change < 6 AND complete = '1' THEN 'No' ELSE '(Missing)' END AS mic01,
        coalesce(proms_proc_code IN ('HR', 'KR') AND complete = '1' AND q2_success IS NOT NULL AND q2_success <> 9, false) AS cca
    FROM (SELECT * REPLACE (CASE WHEN q1_completed_date BETWEEN DATE '2009-01-01' AND DATE '2022-07-01' THEN q1_completed_date END AS q1_completed_date),
                 CASE WHEN coalesce(q1_item_01 = 9, false) OR coalesce(q1_item_02 = 9, false) OR coalesce(q1_item_03 = 9, false) OR coalesce(q1_item_04 = 9, false) OR coalesce(q1_item_05 = 9, false) OR coalesce(q1_item_06 = 9, false) OR coalesce(q1_item_07 = 9, false) OR coalesce(q1_item_08 = 9, false) OR coalesce(q1_item_09 = 9, false) OR coalesce(q1_item_10 = 9, false) OR coalesce(q1_item_11 = 9, false) OR coalesce(q1_item_12 = 9, false) OR coalesce(q2_item_01 = 9, false) OR coalesce(q2_item_02 = 9, false) OR coalesce(q2_item_03 = 9, false) OR coalesce(q2_item_04 = 9, false) OR coalesce(q2_item_05 = 9, false) OR coalesce(q2_item_06 = 9, false) OR coalesce(q2_item_07 = 9, false) OR coalesce(q2_item_08 = 9, false) OR coalesce(q2_item_09 = 9, false) OR coalesce(q2_item_10 = 9, false) OR coalesce(q2_item_11 = 9, false) OR coalesce(q2_item_12 = 9, false) THEN '0' ELSE '1' END AS complete,
                 q2_score - q1_score AS change,
                 CASE WHEN q2_satisfaction < 4 THEN 'Yes' WHEN q2_satisfaction IN (4, 5) THEN 'No' ELSE '(Missing)' END AS satisfied,
                 CASE WHEN q2_success < 3 THEN 'Yes' WHEN q2_success IN (3, 4, 5) THEN 'No' ELSE '(Missing)' END AS success,
                 CASE WHEN q1_eq5d_health_scale <> 999 AND q2_eq5d_health_scale <> 999
                      THEN q2_eq5d_health_scale - q1_eq5d_health_scale END AS eq_vas_change
          FROM prom_records))
SELECT proms_proc_code, count(*) AS rows, count(DISTINCT (epikey, fyear)) AS distinct_episodes, count(epikey) AS with_epikey,
    count(*) FILTER (WHERE cca) AS cca
FROM proms GROUP BY proms_proc_code
"""


def prom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire counts by procedure."""
    p = clean_proms(Sources(spark, data_dir).prom_records)
    return p.groupBy("proms_proc_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.struct("epikey", "fyear")).cast("long").alias("distinct_episodes"),
        F.count_if(F.col("epikey").isNotNull()).cast("long").alias("with_epikey"),
        F.count_if(F.col("cca")).cast("long").alias("cca"),
    )


# Questionnaires linked to a patient and episode at four date-window settings.
PROM_BRIDGE_LINK_SQL = f"""
WITH {_WORKING_TABLE_CTE},
bridge_one AS (
    SELECT proms_serial_no, study_id FROM (
        SELECT *, row_number() OVER (PARTITION BY proms_serial_no ORDER BY epikey, fyear, study_id NULLS LAST) AS rn FROM prom_bridge)
    WHERE rn = 1),
forms AS (
    SELECT row_number() OVER () AS qid, p.epikey, p.q1_completed_date, p.q2_completed_date, b.study_id
    FROM prom_records p LEFT JOIN bridge_one b USING (proms_serial_no)),
windows AS (
    SELECT qid, bool_or(d1 BETWEEN 0 AND 90 AND d2 BETWEEN 180 AND 365) AS strict,
        bool_or(d1 > -30 AND d1 <= 365 AND d2 BETWEEN 90 AND 730) AS wide, bool_or(d1 BETWEEN 0 AND 90) AS q1_only
    FROM (SELECT f.qid, date_diff('day', f.q1_completed_date, w.cips_admidate) AS d1,
                 date_diff('day', w.cips_admidate, f.q2_completed_date) AS d2
          FROM forms f JOIN working w ON w.epikey = f.epikey AND w.cips_admidate IS NOT NULL)
    GROUP BY qid),
form_flags AS (
    SELECT coalesce(length(f.study_id) < 12, false) AS ok, coalesce(w.strict, false) AS strict,
        coalesce(w.wide, false) AS wide, coalesce(w.q1_only, false) AS q1_only
    FROM forms f LEFT JOIN windows w USING (qid)),
counts AS (
    SELECT 'strict' AS variant, count(*) AS questionnaires, count_if(ok AND strict) AS linked FROM form_flags
    UNION ALL SELECT 'none', count(*), count_if(ok) FROM form_flags
    UNION ALL SELECT 'wide', count(*), count_if(ok AND wide) FROM form_flags
    UNION ALL SELECT 'q1_only', count(*), count_if(ok AND q1_only) FROM form_flags)
SELECT variant, CAST(questionnaires AS BIGINT) AS questionnaires, CAST(linked AS BIGINT) AS linked,
    100.0 * linked / questionnaires AS pct
FROM counts
"""


def prom_bridge_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire linkage yield at four date-window settings."""
    st = Study(spark, data_dir)
    return lk.questionnaire_yield_variants(st.src.prom_records, st.src.prom_bridge, st.working())


# Questionnaires whose bridge rows disagree.
LINKAGE_JOIN_CONFLICTS_SQL = r"""
WITH j AS (SELECT r.proms_serial_no, r.epikey AS r_epikey, b.epikey AS b_epikey, r.fyear AS r_fyear, b.fyear AS b_fyear
           FROM prom_records r JOIN prom_bridge b ON r.proms_serial_no = b.proms_serial_no)
SELECT 'epikey' AS rule, count(DISTINCT proms_serial_no) AS n FROM j WHERE r_epikey <> b_epikey
UNION ALL SELECT 'fyear', count(DISTINCT proms_serial_no) FROM j WHERE r_fyear <> b_fyear
UNION ALL SELECT 'multiple_bridge', count(*) FROM (SELECT proms_serial_no FROM j GROUP BY proms_serial_no
                                                   HAVING count(DISTINCT (b_epikey, b_fyear)) > 1)
"""


def linkage_join_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaires whose bridge rows disagree, per rule."""
    s = Sources(spark, data_dir)
    return lk.bridge_conflicts(s.prom_records, s.prom_bridge)


# Distinct patient ids over all sources.
ALL_PATIENT_IDS_SQL = r"""
SELECT patient_id, bool_or(p) AS in_proms FROM (
    SELECT study_id AS patient_id, false AS p FROM apc_episodes
    UNION ALL SELECT study_id, false FROM death_records
    UNION ALL SELECT nn_nid, false FROM joint_primaries
    UNION ALL SELECT nn_nid, false FROM joint_revisions
    UNION ALL SELECT study_id, true FROM prom_bridge)
WHERE patient_id IS NOT NULL AND patient_id NOT IN ('NULL', '') GROUP BY patient_id
"""


def all_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct patient id over the sources, flagged when it appears in the questionnaire bridge."""
    s = Sources(spark, data_dir)
    parts = [
        s.apc_episodes.select(F.col("study_id").alias("patient_id"), F.lit(False).alias("p")),
        s.death_records.select(F.col("study_id").alias("patient_id"), F.lit(False).alias("p")),
        s.joint_primaries.select(F.col("nn_nid").alias("patient_id"), F.lit(False).alias("p")),
        s.joint_revisions.select(F.col("nn_nid").alias("patient_id"), F.lit(False).alias("p")),
        s.prom_bridge.select(F.col("study_id").alias("patient_id"), F.lit(True).alias("p")),
    ]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    ids = ids.filter(F.col("patient_id").isNotNull() & ~F.col("patient_id").isin("NULL", ""))
    return ids.groupBy("patient_id").agg(F.max("p").alias("in_proms"))


# Key checks of the source tables.
KEY_UNIQUENESS_REPORT_SQL = r"""
SELECT 'apc_episodes' AS table_name, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT epikey, fyear FROM apc_episodes)) AS distinct_keys,
    (SELECT count(*) FROM (SELECT epikey, fyear FROM apc_episodes GROUP BY epikey, fyear HAVING count(*) > 1)) AS duplicated,
    (SELECT count(*) FROM (SELECT epikey, fyear FROM apc_episodes GROUP BY epikey, fyear HAVING count(*) > 1)) = 0 AS is_key
FROM apc_episodes
UNION ALL
SELECT 'death_records' AS table_name, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT study_id FROM death_records)) AS distinct_keys,
    (SELECT count(*) FROM (SELECT study_id FROM death_records GROUP BY study_id HAVING count(*) > 1)) AS duplicated,
    (SELECT count(*) FROM (SELECT study_id FROM death_records GROUP BY study_id HAVING count(*) > 1)) = 0 AS is_key
FROM death_records
UNION ALL
SELECT 'prom_records' AS table_name, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT proms_serial_no FROM prom_records)) AS distinct_keys,
    (SELECT count(*) FROM (SELECT proms_serial_no FROM prom_records GROUP BY proms_serial_no HAVING count(*) > 1)) AS duplicated,
    (SELECT count(*) FROM (SELECT proms_serial_no FROM prom_records GROUP BY proms_serial_no HAVING count(*) > 1)) = 0 AS is_key
FROM prom_records
UNION ALL
SELECT 'prom_bridge' AS table_name, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT proms_serial_no FROM prom_bridge)) AS distinct_keys,
    (SELECT count(*) FROM (SELECT proms_serial_no FROM prom_bridge GROUP BY proms_serial_no HAVING count(*) > 1)) AS duplicated,
    (SELECT count(*) FROM (SELECT proms_serial_no FROM prom_bridge GROUP BY proms_serial_no HAVING count(*) > 1)) = 0 AS is_key
FROM prom_bridge
UNION ALL
SELECT 'joint_primaries' AS table_name, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT primary_procedure_id FROM joint_primaries)) AS distinct_keys,
    (SELECT count(*) FROM (SELECT primary_procedure_id FROM joint_primaries GROUP BY primary_procedure_id HAVING count(*) > 1)) AS duplicated,
    (SELECT count(*) FROM (SELECT primary_procedure_id FROM joint_primaries GROUP BY primary_procedure_id HAVING count(*) > 1)) = 0 AS is_key
FROM joint_primaries
UNION ALL
SELECT 'joint_revisions' AS table_name, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT revision_procedure_id FROM joint_revisions)) AS distinct_keys,
    (SELECT count(*) FROM (SELECT revision_procedure_id FROM joint_revisions GROUP BY revision_procedure_id HAVING count(*) > 1)) AS duplicated,
    (SELECT count(*) FROM (SELECT revision_procedure_id FROM joint_revisions GROUP BY revision_procedure_id HAVING count(*) > 1)) = 0 AS is_key
FROM joint_revisions
"""


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether chosen key columns identify rows in each source table."""
    s = Sources(spark, data_dir)
    checks = [
        ("apc_episodes", ["epikey", "fyear"]), ("death_records", ["study_id"]), ("prom_records", ["proms_serial_no"]),
        ("prom_bridge", ["proms_serial_no"]), ("joint_primaries", ["primary_procedure_id"]),
        ("joint_revisions", ["revision_procedure_id"]),
    ]
    out = None
    for name, keys in checks:
        r = key_report(s.table(name), keys, name)
        out = r if out is None else out.unionByName(r)
    return out


# ------------------------------------------------------------------------------------------------ registry

PRIMARY_COLS = [
    "primary_procedure_id", "nn_nid", "joint", "side", "primary_op_date", "revision_date", "age_at_primary",
    "primary_bmi", "asa_grade", "patient_gender",
]


# Cleaned registry primaries.
REGISTRY_PRIMARIES_CLEAN_SQL = r"""
SELECT primary_procedure_id, CASE WHEN nn_nid IN ('NULL', '', 'NA') THEN NULL ELSE nn_nid END AS nn_nid, CASE WHEN joint IN ('NULL', '', 'NA') THEN NULL ELSE joint END AS joint, CASE WHEN side IN ('NULL', '', 'NA') THEN NULL ELSE side END AS side,
    TRY_CAST(TRY_STRPTIME(substr(CASE WHEN primary_op_date IN ('NULL', '', 'NA') THEN NULL ELSE primary_op_date END, 1, 10), '%Y-%m-%d') AS DATE) AS primary_op_date, TRY_CAST(TRY_STRPTIME(substr(CASE WHEN revision_date IN ('NULL', '', 'NA') THEN NULL ELSE revision_date END, 1, 10), '%Y-%m-%d') AS DATE) AS revision_date,
    TRY_CAST(CASE WHEN age_at_primary IN ('NULL', '', 'NA') THEN NULL ELSE age_at_primary END AS INTEGER) AS age_at_primary,
    CASE WHEN TRY_CAST(CASE WHEN primary_bmi IN ('NULL', '', 'NA') THEN NULL ELSE primary_bmi END AS DOUBLE) BETWEEN 13 AND 80 THEN TRY_CAST(CASE WHEN primary_bmi IN ('NULL', '', 'NA') THEN NULL ELSE primary_bmi END AS DOUBLE) END AS primary_bmi,
    CASE WHEN primary_asa IN ('1', '2') THEN primary_asa ELSE '3+' END AS asa_grade,
    CASE WHEN patient_gender IN ('NULL', '', 'NA') THEN NULL ELSE patient_gender END AS patient_gender
FROM joint_primaries
"""


def registry_primaries_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the cleaned primaries table."""
    table = Study(spark, data_dir).primaries()
    return (write_stage(table, out_dir) if out_dir else table).select(*PRIMARY_COLS)


# Cleaned revisions numbered per joint, with staged-procedure collapse and the primary link; shared by the
# registry SQL below.
_REVISIONS_SEQUENCED_CTE = r"""
rv AS (
    SELECT revision_procedure_id, NULLIF(NULLIF(NULLIF(nn_nid, 'NULL'), ''), 'NA') AS nn_nid,
        NULLIF(NULLIF(NULLIF(joint, 'NULL'), ''), 'NA') AS joint, NULLIF(NULLIF(NULLIF(side, 'NULL'), ''), 'NA') AS side,
        TRY_CAST(TRY_STRPTIME(substr(NULLIF(NULLIF(NULLIF(op_date, 'NULL'), ''), 'NA'), 1, 10), '%Y-%m-%d') AS DATE) AS op_date,
        procedure_type, TRY_CAST(NULLIF(NULLIF(NULLIF(age_at_revision, 'NULL'), ''), 'NA') AS INTEGER) AS age_at_revision
    FROM joint_revisions),
ordered AS (
    SELECT *, lag(procedure_type) OVER w AS prev_type, lag(op_date) OVER w AS prev_date
    FROM rv WINDOW w AS (PARTITION BY nn_nid, joint, side ORDER BY op_date NULLS LAST, revision_procedure_id)),
flagged AS (
    SELECT *, coalesce(contains(procedure_type, 'Stage 2 of 2') AND contains(prev_type, 'Stage 1 of 2')
                       AND date_diff('day', prev_date, op_date) < 365, false)
              OR coalesce(contains(procedure_type, 'Re-operation other than Revision'), false) AS collapsed
    FROM ordered),
numbered AS (
    SELECT *, CASE WHEN NOT collapsed THEN CAST(sum(CASE WHEN collapsed THEN 0 ELSE 1 END) OVER (
                  PARTITION BY nn_nid, joint, side ORDER BY op_date NULLS LAST, revision_procedure_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) END AS seq
    FROM flagged),
recorded AS (
    SELECT DISTINCT revision_procedure_id, NULLIF(NULLIF(NULLIF(nn_nid, 'NULL'), ''), 'NA') AS nn_nid
    FROM joint_primaries WHERE revision_procedure_id IS NOT NULL),
linked AS (
    SELECT n.*, bool_or(coalesce(n.seq = 1 AND r.revision_procedure_id IS NOT NULL, false))
                OVER (PARTITION BY n.nn_nid, n.joint, n.side) AS linked
    FROM numbered n LEFT JOIN recorded r ON r.revision_procedure_id = n.revision_procedure_id AND r.nn_nid = n.nn_nid),
sequenced AS (
    SELECT *, CASE WHEN seq IS NULL THEN NULL WHEN linked THEN least(seq, 3) ELSE 0 END AS revno FROM linked)"""

# Revisions numbered per joint with collapse flag, primary link and capped revision number.
REVISION_SEQUENCE_SQL = f"""
WITH {_REVISIONS_SEQUENCED_CTE}
SELECT revision_procedure_id, nn_nid, joint, side, op_date, collapsed, seq, linked, revno FROM sequenced
"""


# First linked revision per patient and joint type in the cohort window, from the sequenced revisions.
_FIRST_REVISIONS_CTE = r"""
first_revisions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY nn_nid, joint ORDER BY op_date, revision_procedure_id) AS rn FROM sequenced
        WHERE revno = 1 AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30' AND age_at_revision BETWEEN 18 AND 105)
    WHERE rn = 1)"""


def revision_sequence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return revisions with numbering, collapse flag, link flag and capped revision number."""
    table = Study(spark, data_dir).sequenced()
    written = write_stage(table, out_dir) if out_dir else table
    return written.select("revision_procedure_id", "nn_nid", "joint", "side", "op_date", "collapsed", "seq", "linked", "revno")


# One reason per revision by flag priority.
REVISION_REASON_SQL = r"""
SELECT revision_procedure_id, reason, CAST(CASE reason WHEN 'Infection' THEN 1 WHEN 'Malalignment' THEN 2 WHEN 'Loosening/Lysis' THEN 3
        WHEN 'Component Wear' THEN 4 WHEN 'Instability' THEN 5 WHEN 'Fracture' THEN 6 WHEN 'Progressive Arthritis' THEN 7
        WHEN 'Stiffness' THEN 8 WHEN 'Unexplained pain' THEN 9 WHEN 'Other' THEN 10 ELSE 11 END AS INTEGER) AS reason_rank,
    CASE reason WHEN 'Component Wear' THEN 'Loosening/Lysis' WHEN 'Not specified' THEN 'Other' ELSE reason END AS reason_group
FROM (SELECT revision_procedure_id, CASE
        WHEN ind_rev_other = '1' THEN 'Other'
        WHEN ind_rev_pain = '1' THEN 'Unexplained pain'
        WHEN ind_rev_stiffness = '1' THEN 'Stiffness'
        WHEN ind_rev_progressive_arthritis = '1' THEN 'Progressive Arthritis'
        WHEN ind_rev_periprosthetic_fracture = '1' THEN 'Fracture'
        WHEN ind_rev_instability = '1' OR ind_rev_dislocation = '1' THEN 'Instability'
        WHEN ind_rev_wear = '1' OR ind_rev_implant_fracture = '1' THEN 'Component Wear'
        WHEN ind_rev_lysis = '1' OR ind_rev_aseptic_loosening = '1' THEN 'Loosening/Lysis'
        WHEN ind_rev_malalignment = '1' THEN 'Malalignment'
        WHEN ind_rev_infection = '1' THEN 'Infection'
        ELSE 'Not specified' END AS reason FROM joint_revisions)
"""


def hip_revision_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reason per hip revision, by the hip hierarchy over both forms' flags."""
    src = Sources(spark, data_dir)
    return rg.hip_reasons(src.joint_revisions, src.table("hip_revision_details"))


def partial_knee_revision_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reason of the first revision of each partial knee replacement."""
    src = Sources(spark, data_dir)
    return rg.partial_knee_reasons(src.joint_primaries, src.joint_revisions)


def revision_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reason per revision by the fixed priority, with its table rank and reporting group."""
    return Study(spark, data_dir).revisions().select("revision_procedure_id", "reason", "reason_rank", "reason_group")


# Revisions per joint and reason with percentages.
REVISION_REASON_FREQUENCY_SQL = r"""
SELECT joint, reason, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY joint) AS pct
FROM (SELECT joint, CASE
        WHEN ind_rev_other = '1' THEN 'Other'
        WHEN ind_rev_pain = '1' THEN 'Unexplained pain'
        WHEN ind_rev_stiffness = '1' THEN 'Stiffness'
        WHEN ind_rev_progressive_arthritis = '1' THEN 'Progressive Arthritis'
        WHEN ind_rev_periprosthetic_fracture = '1' THEN 'Fracture'
        WHEN ind_rev_instability = '1' OR ind_rev_dislocation = '1' THEN 'Instability'
        WHEN ind_rev_wear = '1' OR ind_rev_implant_fracture = '1' THEN 'Component Wear'
        WHEN ind_rev_lysis = '1' OR ind_rev_aseptic_loosening = '1' THEN 'Loosening/Lysis'
        WHEN ind_rev_malalignment = '1' THEN 'Malalignment'
        WHEN ind_rev_infection = '1' THEN 'Infection'
        ELSE 'Not specified' END AS reason FROM joint_revisions) GROUP BY joint, reason
"""


def revision_reason_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions per joint and reason with percentages, in reason order."""
    r = Study(spark, data_dir).revisions()
    counts = freq(r, ["reason", "reason_rank"], within=["joint"])
    return counts.orderBy("joint", "reason_rank").select("joint", "reason", "n", "pct")


# First linked revision per patient and joint type in the cohort window, aged 18 to 105.
FIRST_REVISION_COHORT_SQL = f"""
WITH {_REVISIONS_SEQUENCED_CTE},
reasons AS ({REVISION_REASON_SQL})
SELECT nn_nid, joint, revision_procedure_id, side, op_date, reason FROM (
    SELECT s.*, r.reason, row_number() OVER (PARTITION BY s.nn_nid, s.joint ORDER BY s.op_date, s.revision_procedure_id) AS rn
    FROM sequenced s JOIN reasons r USING (revision_procedure_id)
    WHERE s.revno = 1 AND s.op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30' AND s.age_at_revision BETWEEN 18 AND 105)
WHERE rn = 1
"""


def first_revision_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's first linked revision per joint type in the cohort window."""
    return Study(spark, data_dir).first_revisions().select("nn_nid", "joint", "revision_procedure_id", "side", "op_date", "reason")


# Earliest second and third-or-later knee revision per patient and side in the cohort window.
LATER_REVISION_COHORTS_SQL = f"""
WITH {_REVISIONS_SEQUENCED_CTE}
SELECT revision_procedure_id, nn_nid, side, cohort, op_date FROM (
    SELECT *, row_number() OVER (PARTITION BY nn_nid, side, cohort ORDER BY op_date, revision_procedure_id) AS rn
    FROM (SELECT *, CASE WHEN revno = 2 THEN 'second' ELSE 'third_plus' END AS cohort FROM sequenced
          WHERE joint = 'knee' AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30' AND revno IN (2, 3)))
WHERE rn = 1
"""


def later_revision_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and third-or-later knee revision cohorts."""
    return rg.later_revision_cohorts(Study(spark, data_dir).sequenced()).select(
        "revision_procedure_id", "nn_nid", "side", "cohort", "op_date"
    )


# Revisions left per joint after each cumulative step to the first-revision cohort.
REGISTRY_ATTRITION_SQL = f"""
WITH {_REVISIONS_SEQUENCED_CTE},
firsts AS (
    SELECT revision_procedure_id FROM (
        SELECT *, row_number() OVER (PARTITION BY nn_nid, joint ORDER BY op_date, revision_procedure_id) AS rn FROM sequenced
        WHERE revno = 1 AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30' AND age_at_revision BETWEEN 18 AND 105)
    WHERE rn = 1),
steps AS (
    SELECT s.joint,
        count(*) AS s1,
        count_if(NOT collapsed) AS s2,
        count_if(NOT collapsed AND linked) AS s3,
        count_if(NOT collapsed AND linked AND revno = 1) AS s4,
        count_if(NOT collapsed AND linked AND revno = 1 AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30') AS s5,
        count_if(NOT collapsed AND linked AND revno = 1 AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30'
                 AND age_at_revision BETWEEN 18 AND 105) AS s6,
        count_if(NOT collapsed AND linked AND revno = 1 AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30'
                 AND age_at_revision BETWEEN 18 AND 105 AND f.revision_procedure_id IS NOT NULL) AS s7
    FROM sequenced s LEFT JOIN firsts f USING (revision_procedure_id) GROUP BY s.joint),
long AS (
    SELECT joint, CAST(substr(step, 2) AS INTEGER) AS step, CAST(remaining AS BIGINT) AS remaining
    FROM steps UNPIVOT (remaining FOR step IN (s1, s2, s3, s4, s5, s6, s7)))
SELECT joint, step, remaining,
    CAST(coalesce(lag(remaining) OVER (PARTITION BY joint ORDER BY step) - remaining, 0) AS BIGINT) AS excluded
FROM long
"""


def registry_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions left after each step to the first-revision cohort, per joint."""
    return rg.registry_attrition(Study(spark, data_dir).sequenced())


# Time from each first revision to re-revision, death or the study end, with status and two-year flag.
REREVISION_OUTCOME_SQL = f"""
WITH {_REVISIONS_SEQUENCED_CTE},
{_FIRST_REVISIONS_CTE},
clean_deaths AS (
    SELECT study_id, dod FROM (
        SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY
            CASE match_rank WHEN 1 THEN 1 WHEN 8 THEN 2 WHEN 0 THEN 3 ELSE 4 END, dod NULLS LAST, death_id) AS rn
        FROM (SELECT DISTINCT * FROM death_records WHERE length(study_id) < 12))
    WHERE rn = 1),
partial_ids AS (
    SELECT DISTINCT revision_procedure_id FROM joint_primaries
    WHERE revision_procedure_id IS NOT NULL
      AND (starts_with(primary_patient_procedure, 'Unicondylar') OR starts_with(primary_patient_procedure, 'Patellofemoral'))),
later AS (
    SELECT nn_nid, joint, side, min(CASE WHEN revno = 2 THEN op_date END) AS d2, min(CASE WHEN revno = 3 THEN op_date END) AS d3
    FROM sequenced WHERE revno IN (2, 3) GROUP BY nn_nid, joint, side),
dated AS (
    SELECT f.revision_procedure_id, f.op_date, d.dod,
        coalesce(CASE WHEN date_diff('day', f.op_date, l.d2) <> 0 THEN l.d2 END,
                 CASE WHEN date_diff('day', f.op_date, l.d3) <> 0 THEN l.d3 END) AS next_date
    FROM first_revisions f
    LEFT JOIN later l ON l.nn_nid = f.nn_nid AND l.joint = f.joint AND l.side = f.side
    LEFT JOIN clean_deaths d ON d.study_id = f.nn_nid
    WHERE NOT (f.joint = 'knee' AND f.revision_procedure_id IN (SELECT revision_procedure_id FROM partial_ids))),
status AS (
    SELECT *, CASE WHEN next_date <= DATE '2019-12-31' THEN 'Re-revised' WHEN dod <= DATE '2019-12-31' THEN 'Dead'
                   ELSE 'Unrevised' END AS status
    FROM dated),
timed AS (
    SELECT *, CAST(date_diff('day', op_date, CASE status WHEN 'Re-revised' THEN next_date WHEN 'Dead' THEN dod
                                                 ELSE DATE '2019-12-31' END) AS INTEGER) AS days
    FROM status)
SELECT revision_procedure_id, status, days, days / 365.25 AS years, CAST(status = 'Re-revised' AS INTEGER) AS event,
    coalesce(date_diff('day', op_date, next_date) < 730, false) AS rerev_2y, coalesce(dod < next_date, false) AS died_first
FROM timed WHERE days > 0
"""


def rerevision_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to re-revision or death per first revision, with status and two-year flag."""
    return Study(spark, data_dir).outcome().select(
        "revision_procedure_id", "status", "days", "years", "event", "rerev_2y", "died_first"
    )


# Revision-primary pairs per joint and how many share the consultant and the unit.
SAME_TEAM_AGREEMENT_SQL = f"""
WITH {_REVISIONS_SEQUENCED_CTE},
{_FIRST_REVISIONS_CTE},
teams AS (
    SELECT revision_procedure_id, NULLIF(NULLIF(NULLIF(consultant, 'NULL'), ''), 'NA') AS consultant,
        NULLIF(NULLIF(NULLIF(surgical_unit_id, 'NULL'), ''), 'NA') AS unit
    FROM joint_revisions),
primary_teams AS (
    SELECT revision_procedure_id, NULLIF(NULLIF(NULLIF(primary_consultant, 'NULL'), ''), 'NA') AS p_consultant,
        NULLIF(NULLIF(NULLIF(primary_surgical_unit_id, 'NULL'), ''), 'NA') AS p_unit
    FROM joint_primaries WHERE revision_procedure_id IS NOT NULL)
SELECT f.joint, count(*) AS pairs, count_if(t.consultant = p.p_consultant) AS same_consultant,
    count_if(t.unit = p.p_unit) AS same_unit
FROM first_revisions f JOIN teams t USING (revision_procedure_id) JOIN primary_teams p USING (revision_procedure_id)
GROUP BY f.joint
"""


def same_team_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions by the same consultant and unit as the linked primary, per joint."""
    st = Study(spark, data_dir)
    return oc.same_team(st.first_revisions(), st.primaries())


# Insert thickness from the implant text.
BEARING_THICKNESS_SQL = r"""
SELECT revision_procedure_id,
    TRY_CAST(COALESCE(NULLIF(regexp_extract(meniscal_details01, '(?i)\b(?:insert|bearing|surface)\b.*?(\d+)mm', 1), ''),
                      NULLIF(regexp_extract(meniscal_details01, '(\d+)mm', 1), '')) AS INTEGER) AS thickness_mm
FROM joint_revisions WHERE meniscal_details01 IS NOT NULL AND meniscal_details01 <> 'NULL'
"""


def bearing_thickness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert thickness in millimetres from the free-text implant details."""
    r = Sources(spark, data_dir).joint_revisions
    text = F.col("meniscal_details01")
    after_word = F.regexp_extract(text, r"(?i)\b(?:insert|bearing|surface)\b.*?(\d+)mm", 1)
    any_mm = F.regexp_extract(text, r"(\d+)mm", 1)
    pick = F.when(after_word != "", after_word).when(any_mm != "", any_mm)
    return r.filter(text.isNotNull() & (text != "NULL")).select("revision_procedure_id", pick.try_cast("int").alias("thickness_mm"))


# Implant terms searched in the revision text columns (Java regular expressions, case ignored).
IMPLANT_TERMS = {"sleeve": "(?i)sleeve", "cone": "(?i)cone", "wedge": "(?i)wedge", "stem": r"(?i)\bstem\b"}


# Rows per text column and implant term.
IMPLANT_TERMS_SEARCH_SQL = r"""
WITH cells AS (UNPIVOT (SELECT * EXCLUDE (revision_procedure_id) FROM joint_revisions)
               ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, 'sleeve' AS term, count(*) AS rows FROM cells WHERE regexp_matches(v, '(?i)sleeve') GROUP BY column_name
UNION ALL
SELECT column_name, 'cone' AS term, count(*) AS rows FROM cells WHERE regexp_matches(v, '(?i)cone') GROUP BY column_name
UNION ALL
SELECT column_name, 'wedge' AS term, count(*) AS rows FROM cells WHERE regexp_matches(v, '(?i)wedge') GROUP BY column_name
UNION ALL
SELECT column_name, 'stem' AS term, count(*) AS rows FROM cells WHERE regexp_matches(v, '(?i)\bstem\b') GROUP BY column_name
"""


def implant_terms_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which revision text columns mention sleeve, cone, wedge or stem, with row counts."""
    return term_search(Sources(spark, data_dir).joint_revisions, IMPLANT_TERMS)


# Partial knee primaries per year and type, zero-filled.
PARTIAL_KNEE_YEAR_BY_TYPE_SQL = r"""
WITH k AS (
    SELECT year(TRY_CAST(TRY_STRPTIME(substr(CASE WHEN primary_op_date IN ('NULL', '', 'NA') THEN NULL ELSE primary_op_date END, 1, 10), '%Y-%m-%d') AS DATE)) AS y,
        CASE WHEN starts_with(primary_patient_procedure, 'Patellofemoral') THEN 'pfjr'
             WHEN starts_with(primary_patient_procedure, 'Unicondylar') THEN 'ukr' END AS t
    FROM joint_primaries),
kk AS (SELECT * FROM k WHERE t IS NOT NULL AND y IS NOT NULL),
years AS (SELECT range AS y FROM range((SELECT min(y) FROM kk), (SELECT max(y) FROM kk) + 1))
SELECT CAST(years.y AS VARCHAR) AS year, count(*) FILTER (WHERE t = 'pfjr') AS pfjr, count(*) FILTER (WHERE t = 'ukr') AS ukr,
    count(t) AS total
FROM years LEFT JOIN kk ON years.y = kk.y GROUP BY years.y
"""


def partial_knee_year_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial knee primaries per year and unit type, zero-filled."""
    return oc.partial_knee_years(Study(spark, data_dir).primaries())


# ------------------------------------------------------------------------------------------------ linkage

# Deaths, nearest episode and best questionnaire for a registry cohort named ``linkage_cohort`` (one row per
# ``cohort_key``, with nn_nid, op_date and side_key) and episodes named ``candidate_episodes`` (working-table
# rows with a side_key: '' to link on the patient only, or the registry side an episode's laterality fits);
# shared by the linkage SQL below.
_LINKAGE_CTE = r"""
clean_deaths AS (
    SELECT study_id, dod FROM (
        SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY
            CASE match_rank WHEN 1 THEN 1 WHEN 8 THEN 2 WHEN 0 THEN 3 ELSE 4 END, dod NULLS LAST, death_id) AS rn
        FROM (SELECT DISTINCT * FROM death_records WHERE length(study_id) < 12))
    WHERE rn = 1),
clean_proms AS (
    SELECT proms_serial_no, epikey, episode_match_rank, q2_score - q1_score AS change,
        CASE WHEN q1_completed_date BETWEEN DATE '2009-01-01' AND DATE '2022-07-01' THEN q1_completed_date END AS q1_date,
        CASE WHEN q2_completed_date BETWEEN DATE '2009-01-01' AND DATE '2022-07-01' THEN q2_completed_date END AS q2_date
    FROM prom_records),
with_deaths AS (
    SELECT c.*, d.dod FROM linkage_cohort c LEFT JOIN clean_deaths d ON d.study_id = c.nn_nid
    WHERE d.dod IS NULL OR d.dod >= c.op_date),
episode_candidates AS (
    SELECT x.cohort_key, w.epikey, w.fyear, w.cips_admidate, w.cci, w.los,
        row_number() OVER (PARTITION BY x.cohort_key ORDER BY abs(date_diff('day', x.op_date, w.cips_admidate)), w.epikey, w.fyear) AS rn
    FROM with_deaths x JOIN candidate_episodes w ON w.study_id = x.nn_nid AND w.side_key = x.side_key
        AND w.cips_admidate BETWEEN x.op_date - INTERVAL 7 DAY AND x.op_date + INTERVAL 7 DAY),
with_episode AS (
    SELECT x.*, e.epikey, e.cips_admidate, e.cci, e.los, CAST(date_diff('day', x.op_date, e.cips_admidate) AS INTEGER) AS day_diff
    FROM with_deaths x LEFT JOIN episode_candidates e ON e.cohort_key = x.cohort_key AND e.rn = 1),
questionnaires AS (
    SELECT x.cohort_key, p.proms_serial_no, p.change,
        row_number() OVER (PARTITION BY x.cohort_key ORDER BY p.episode_match_rank NULLS LAST, p.proms_serial_no) AS rn
    FROM with_episode x JOIN clean_proms p ON p.epikey = x.epikey
        AND date_diff('day', p.q1_date, x.cips_admidate) BETWEEN 0 AND 90
        AND date_diff('day', x.cips_admidate, p.q2_date) BETWEEN 180 AND 365),
linked_rows AS (
    SELECT x.*, q.proms_serial_no, q.change
    FROM with_episode x LEFT JOIN questionnaires q ON q.cohort_key = x.cohort_key AND q.rn = 1)"""

# Cleaned primaries and each patient's first primary per joint type in the cohort window.
_FIRST_PRIMARIES_CTE = r"""
primaries AS (
    SELECT primary_procedure_id, NULLIF(NULLIF(NULLIF(nn_nid, 'NULL'), ''), 'NA') AS nn_nid, joint,
        TRY_CAST(TRY_STRPTIME(substr(NULLIF(NULLIF(NULLIF(primary_op_date, 'NULL'), ''), 'NA'), 1, 10), '%Y-%m-%d') AS DATE) AS op_date,
        TRY_CAST(NULLIF(NULLIF(NULLIF(age_at_primary, 'NULL'), ''), 'NA') AS INTEGER) AS age
    FROM joint_primaries),
first_primaries AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY nn_nid, joint ORDER BY op_date, primary_procedure_id) AS rn FROM primaries
        WHERE op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30' AND age BETWEEN 18 AND 105)
    WHERE rn = 1)"""

# First revisions linked to deaths, the nearest hospital episode and a questionnaire.
LINK_FIRST_REVISION_SQL = f"""
WITH {_WORKING_TABLE_CTE},
{_REVISIONS_SEQUENCED_CTE},
{_FIRST_REVISIONS_CTE},
linkage_cohort AS (SELECT revision_procedure_id AS cohort_key, joint, nn_nid, op_date, '' AS side_key FROM first_revisions),
candidate_episodes AS (SELECT *, '' AS side_key FROM working),
{_LINKAGE_CTE}
SELECT cohort_key AS revision_procedure_id, joint, nn_nid, dod, epikey, day_diff, cci, los, proms_serial_no, change FROM linked_rows
"""

# Each patient's first primary per joint type linked to deaths, the nearest hospital episode and a questionnaire.
LINK_FIRST_PRIMARY_SQL = f"""
WITH {_WORKING_TABLE_CTE},
{_FIRST_PRIMARIES_CTE},
linkage_cohort AS (SELECT primary_procedure_id AS cohort_key, joint, nn_nid, op_date, '' AS side_key FROM first_primaries),
candidate_episodes AS (SELECT *, '' AS side_key FROM working),
{_LINKAGE_CTE}
SELECT cohort_key AS primary_procedure_id, joint, nn_nid, dod, epikey, day_diff, cci, los, proms_serial_no, change FROM linked_rows
"""


def link_first_revision(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the linked first-revision table."""
    table = Study(spark, data_dir).linked_first_revision()
    written = write_stage(table, out_dir) if out_dir else table
    return written.select("revision_procedure_id", "joint", *LINK_COLS)


def link_first_primary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the linked first-primary table."""
    table = Study(spark, data_dir).linked_first_primary()
    written = write_stage(table, out_dir) if out_dir else table
    return written.select("primary_procedure_id", "joint", *LINK_COLS)


# Working-table episodes offered to a registry side by their laterality: left to L, right to R, bilateral to both.
_SIDED_EPISODES_CTE = f"""
laterality AS ({EPISODE_LATERALITY_SQL}),
candidate_episodes AS (
    SELECT w.*, s.side_key FROM working w JOIN laterality l USING (epikey, fyear)
    JOIN (VALUES ('left', 'L'), ('bilateral', 'L'), ('right', 'R'), ('bilateral', 'R')) s(side, side_key) ON s.side = l.side)"""

# First primary per side linked to a same-side episode; both sides stacked.
LINK_PRIMARY_BY_SIDE_SQL = f"""
WITH {_WORKING_TABLE_CTE},
sided_primaries AS (
    SELECT primary_procedure_id, NULLIF(NULLIF(NULLIF(nn_nid, 'NULL'), ''), 'NA') AS nn_nid, joint,
        NULLIF(NULLIF(NULLIF(side, 'NULL'), ''), 'NA') AS side,
        TRY_CAST(TRY_STRPTIME(substr(NULLIF(NULLIF(NULLIF(primary_op_date, 'NULL'), ''), 'NA'), 1, 10), '%Y-%m-%d') AS DATE) AS op_date,
        TRY_CAST(NULLIF(NULLIF(NULLIF(age_at_primary, 'NULL'), ''), 'NA') AS INTEGER) AS age
    FROM joint_primaries),
linkage_cohort AS (
    SELECT primary_procedure_id AS cohort_key, joint, side, nn_nid, op_date, side AS side_key FROM (
        SELECT *, row_number() OVER (PARTITION BY nn_nid, joint, side ORDER BY op_date, primary_procedure_id) AS rn
        FROM sided_primaries
        WHERE side IN ('L', 'R') AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30' AND age BETWEEN 18 AND 105)
    WHERE rn = 1),
{_SIDED_EPISODES_CTE},
{_LINKAGE_CTE}
SELECT DISTINCT cohort_key AS primary_procedure_id, joint, side, nn_nid, dod, epikey, day_diff, cci, los, proms_serial_no, change
FROM linked_rows
"""

# First revision per side (ranked before dropping unknown patients) linked to a same-side episode.
LINK_REVISION_BY_SIDE_SQL = f"""
WITH {_WORKING_TABLE_CTE},
{_REVISIONS_SEQUENCED_CTE},
linkage_cohort AS (
    SELECT revision_procedure_id AS cohort_key, joint, side, nn_nid, op_date, side AS side_key FROM (
        SELECT *, row_number() OVER (PARTITION BY nn_nid, joint, side ORDER BY op_date, revision_procedure_id) AS rn
        FROM sequenced WHERE revno = 1 AND side IN ('L', 'R'))
    WHERE rn = 1 AND nn_nid IS NOT NULL),
{_SIDED_EPISODES_CTE},
{_LINKAGE_CTE}
SELECT DISTINCT cohort_key AS revision_procedure_id, joint, side, nn_nid, dod, epikey, day_diff, cci, los, proms_serial_no, change
FROM linked_rows
"""

# Second and third-or-later knee revisions linked to deaths, episodes and questionnaires.
LINK_LATER_REVISIONS_SQL = f"""
WITH {_WORKING_TABLE_CTE},
{_REVISIONS_SEQUENCED_CTE},
linkage_cohort AS (
    SELECT revision_procedure_id AS cohort_key, cohort, nn_nid, op_date, '' AS side_key FROM (
        SELECT *, row_number() OVER (PARTITION BY nn_nid, side, cohort ORDER BY op_date, revision_procedure_id) AS rn
        FROM (SELECT *, CASE WHEN revno = 2 THEN 'second' ELSE 'third_plus' END AS cohort FROM sequenced
              WHERE joint = 'knee' AND op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30' AND revno IN (2, 3)))
    WHERE rn = 1),
candidate_episodes AS (SELECT *, '' AS side_key FROM working),
{_LINKAGE_CTE}
SELECT cohort_key AS revision_procedure_id, cohort, proms_serial_no IS NOT NULL AS prom_linked, nn_nid, dod, epikey, day_diff,
    cci, los, proms_serial_no, change
FROM linked_rows
"""


def link_primary_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """First primary per side linked to a same-side episode; both sides stacked."""
    st = Study(spark, data_dir)
    cohort = lk.first_primary_cohort(st.primaries(), per_side=True)
    linked = lk.link(cohort, ["primary_procedure_id"], st.deaths(), st.working(), st.proms(),
                     laterality=ep.laterality(st.src.apc_episodes))
    return linked.select("primary_procedure_id", "joint", "side", *LINK_COLS).distinct()


def link_revision_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """First revision per side linked to a same-side episode; both sides stacked."""
    st = Study(spark, data_dir)
    cohort = lk.first_revision_per_side(st.sequenced())
    linked = lk.link(cohort, ["revision_procedure_id"], st.deaths(), st.working(), st.proms(),
                     laterality=ep.laterality(st.src.apc_episodes))
    return linked.select("revision_procedure_id", "joint", "side", *LINK_COLS).distinct()


def link_later_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and third-or-later knee revisions linked to deaths, episodes and questionnaires."""
    st = Study(spark, data_dir)
    cohort = rg.later_revision_cohorts(st.sequenced())
    linked = lk.link(cohort, ["revision_procedure_id"], st.deaths(), st.working(), st.proms())
    return linked.select(
        "revision_procedure_id", "cohort", F.col("proms_serial_no").isNotNull().alias("prom_linked"), *LINK_COLS
    )


# Linked first revisions and first primaries with an episode, counted per source and day difference.
NEAREST_EPISODE_DIFF_HISTOGRAM_SQL = f"""
WITH {_WORKING_TABLE_CTE},
{_REVISIONS_SEQUENCED_CTE},
{_FIRST_REVISIONS_CTE},
{_FIRST_PRIMARIES_CTE},
linkage_cohort AS (
    SELECT 'revision:' || revision_procedure_id AS cohort_key, 'revision' AS source, joint, nn_nid, op_date, '' AS side_key
    FROM first_revisions
    UNION ALL
    SELECT 'primary:' || primary_procedure_id AS cohort_key, 'primary' AS source, joint, nn_nid, op_date, '' AS side_key
    FROM first_primaries),
candidate_episodes AS (SELECT *, '' AS side_key FROM working),
{_LINKAGE_CTE}
SELECT source, day_diff, count(*) AS n FROM linked_rows WHERE epikey IS NOT NULL GROUP BY source, day_diff
"""


def nearest_episode_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day differences between operation and linked admission, per source."""
    st = Study(spark, data_dir)
    rev = st.linked_first_revision().select(F.lit("revision").alias("source"), "epikey", "day_diff")
    pri = st.linked_first_primary().select(F.lit("primary").alias("source"), "epikey", "day_diff")
    both = rev.unionByName(pri).filter(F.col("epikey").isNotNull())
    return both.groupBy("source", "day_diff").agg(F.count(F.lit(1)).cast("long").alias("n"))


def linked_table_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the linked first-revision table as CSV with a header and compare row counts after writing."""
    out_dir = out_dir or new_run_dir(spark, "linked_first_revision_csv")
    table = link_first_revision(spark, data_dir)
    written, read = export_csv(table, out_dir)
    return spark.createDataFrame([(written, read)], "rows_written bigint, rows_read bigint")


# Questionnaire date problems of linked first primaries, against the operation date.
PROM_DATE_PROBLEM_SQL = f"""
WITH {_WORKING_TABLE_CTE},
{_FIRST_PRIMARIES_CTE},
linkage_cohort AS (SELECT primary_procedure_id AS cohort_key, joint, nn_nid, op_date, '' AS side_key FROM first_primaries),
candidate_episodes AS (SELECT *, '' AS side_key FROM working),
{_LINKAGE_CTE},
picked AS (
    SELECT * FROM (
        SELECT l.cohort_key, l.op_date, p.q1_date, p.q2_date,
            row_number() OVER (PARTITION BY l.cohort_key ORDER BY p.proms_serial_no, p.q1_date NULLS LAST, p.q2_date NULLS LAST) AS rn
        FROM linked_rows l JOIN clean_proms p ON p.epikey = l.epikey WHERE l.epikey IS NOT NULL)
    WHERE rn = 1)
SELECT cohort_key AS primary_procedure_id,
    CASE WHEN date_diff('day', q1_date, op_date) < 0 THEN 1 WHEN date_diff('day', q1_date, op_date) > 90 THEN 2
         WHEN q1_date IS NULL THEN 3 WHEN date_diff('day', op_date, q2_date) < 180 THEN 4
         WHEN date_diff('day', op_date, q2_date) > 365 THEN 5 WHEN q2_date IS NULL THEN 6 ELSE 0 END AS problem
FROM picked
"""


def prom_date_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire date problems of linked first primaries."""
    st = Study(spark, data_dir)
    return oc.prom_date_problem(st.linked_first_primary(), st.proms())


# ------------------------------------------------------------------------------------------------ outcomes

def km_rerevision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier cumulative re-revision at 0, 2, 5 and 10 years."""
    return oc.km_rerevision(Study(spark, data_dir).outcome())


def km_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers at risk, events and censored per year of follow-up."""
    return oc.km_risk_table(Study(spark, data_dir).outcome())


# Reason group by two-year re-revision, with percentages of each two-year value and a total row.
REREVISION_2Y_BY_REASON_SQL = f"""
WITH outcome AS ({REREVISION_OUTCOME_SQL}),
reasons AS ({REVISION_REASON_SQL}),
grouped AS (SELECT r.reason_group, o.rerev_2y FROM outcome o JOIN reasons r USING (revision_procedure_id)),
cells AS (
    SELECT reason_group, rerev_2y, count(*) AS n FROM grouped GROUP BY reason_group, rerev_2y
    UNION ALL
    SELECT 'Total', rerev_2y, count(*) FROM grouped GROUP BY rerev_2y)
SELECT reason_group, rerev_2y, CAST(n AS BIGINT) AS n,
    100.0 * n / sum(CASE WHEN reason_group <> 'Total' THEN n END) OVER (PARTITION BY rerev_2y) AS pct
FROM cells
"""


def rerevision_2y_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason group by two-year re-revision with column percentages."""
    return oc.early_failure_crosstab(Study(spark, data_dir).outcome())


def competing_risk_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative incidence of revision by reason with death competing, partial knees."""
    return oc.competing_incidence(Study(spark, data_dir).partial_knees())


# Illness-death state at the study end for partial knee primaries, with years to revision and death.
ILLNESS_DEATH_STATE_SQL = f"""
WITH {_REVISIONS_SEQUENCED_CTE},
clean_deaths AS (
    SELECT study_id, dod FROM (
        SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY
            CASE match_rank WHEN 1 THEN 1 WHEN 8 THEN 2 WHEN 0 THEN 3 ELSE 4 END, dod NULLS LAST, death_id) AS rn
        FROM (SELECT DISTINCT * FROM death_records WHERE length(study_id) < 12))
    WHERE rn = 1),
partial_primaries AS (
    SELECT * FROM (
        SELECT primary_procedure_id, NULLIF(NULLIF(NULLIF(nn_nid, 'NULL'), ''), 'NA') AS nn_nid, joint,
            NULLIF(NULLIF(NULLIF(side, 'NULL'), ''), 'NA') AS side,
            TRY_CAST(TRY_STRPTIME(substr(NULLIF(NULLIF(NULLIF(primary_op_date, 'NULL'), ''), 'NA'), 1, 10), '%Y-%m-%d') AS DATE) AS op_date
        FROM joint_primaries
        WHERE starts_with(primary_patient_procedure, 'Unicondylar') OR starts_with(primary_patient_procedure, 'Patellofemoral'))
    WHERE op_date BETWEEN DATE '2009-01-01' AND DATE '2019-06-30'),
first_revision AS (SELECT nn_nid, joint, side, min(op_date) AS rev_date FROM sequenced WHERE seq = 1 GROUP BY nn_nid, joint, side),
joined AS (
    SELECT c.primary_procedure_id, c.op_date, f.rev_date, d.dod,
        CASE WHEN f.rev_date <= DATE '2019-12-31' THEN f.rev_date END AS rev_in, CASE WHEN d.dod <= DATE '2019-12-31' THEN d.dod END AS dod_in
    FROM partial_primaries c
    LEFT JOIN first_revision f ON f.nn_nid = c.nn_nid AND f.joint = c.joint AND f.side = c.side
    LEFT JOIN clean_deaths d ON d.study_id = c.nn_nid)
SELECT primary_procedure_id,
    CASE WHEN dod_in IS NOT NULL AND (rev_in IS NULL OR dod_in <= rev_in) THEN 'dead_unrevised'
         WHEN rev_in IS NOT NULL AND dod_in IS NOT NULL THEN 'revised_dead'
         WHEN rev_in IS NOT NULL THEN 'revised_alive' ELSE 'alive_unrevised' END AS state,
    date_diff('day', op_date, rev_date) / 365.25 AS rev_years, date_diff('day', op_date, dod) / 365.25 AS death_years
FROM joined
"""


def illness_death_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Illness-death state at the study end for partial knee primaries."""
    return oc.illness_death(Study(spark, data_dir).partial_knees())


def mortality_90d_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ninety-day mortality after first revision with exact Poisson interval."""
    return oc.mortality_rate(Study(spark, data_dir).linked_first_revision())


def complication_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical complications within 90 days of linked first revisions with Poisson interval."""
    return oc.complication_rate(Study(spark, data_dir).linked_first_revision())


# Length of stay of linked first revisions per reason group and overall.
LENGTH_OF_STAY_SUMMARY_SQL = f"""
WITH linked AS ({LINK_FIRST_REVISION_SQL}),
reasons AS ({REVISION_REASON_SQL}),
stays AS (
    SELECT r.reason_group AS grp, l.los FROM linked l JOIN reasons r USING (revision_procedure_id) WHERE l.los IS NOT NULL
    UNION ALL
    SELECT 'Overall', los FROM linked WHERE los IS NOT NULL)
SELECT grp, count(*) AS n, round_even(avg(los), 1) AS mean, quantile_cont(CAST(los AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(los AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(los AS DOUBLE), 0.75) AS q3, CAST(max(los) AS INTEGER) AS max
FROM stays GROUP BY grp
"""


def length_of_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay of linked first revisions per group."""
    return oc.stay_summary(Study(spark, data_dir).linked_first_revision())


def baseline_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline table of the first-revision cohort."""
    return oc.baseline_table(Study(spark, data_dir).linked_first_revision())


def prom_outcome_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire outcomes of first revisions per reason group."""
    return oc.prom_table(Study(spark, data_dir).linked_first_revision())


def prom_outcome_by_reason_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case score change by reason group and responder status."""
    return oc.prom_by_response(Study(spark, data_dir).linked_first_revision())


def prom_yield_wilson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire linkage yield per source and joint with Wilson interval."""
    st = Study(spark, data_dir)
    rev = st.linked_first_revision().select(F.lit("revision").alias("source"), "joint", "proms_serial_no")
    pri = st.linked_first_primary().select(F.lit("primary").alias("source"), "joint", "proms_serial_no")
    return oc.yield_wilson(rev.unionByName(pri))


def outcome_table_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted outcome table: re-revision, mortality, complications and stay per group."""
    st = Study(spark, data_dir)
    linked = st.linked_first_revision()
    return oc.combined_outcomes(
        oc.km_rerevision(st.outcome()), oc.mortality_rate(linked), oc.complication_rate(linked), oc.stay_summary(linked)
    )


# Revisions of the joint by the same consultant and the same unit in the 365 days before each revision.
REVISION_CASELOAD_SQL = r"""
WITH r AS (
    SELECT revision_procedure_id, joint, NULLIF(NULLIF(NULLIF(consultant, 'NULL'), ''), 'NA') AS consultant,
        NULLIF(NULLIF(NULLIF(surgical_unit_id, 'NULL'), ''), 'NA') AS unit,
        TRY_CAST(TRY_STRPTIME(substr(NULLIF(NULLIF(NULLIF(op_date, 'NULL'), ''), 'NA'), 1, 10), '%Y-%m-%d') AS DATE) AS op_date
    FROM joint_revisions)
SELECT revision_procedure_id, op_date,
    CASE WHEN op_date IS NOT NULL AND consultant IS NOT NULL THEN (SELECT count(*) FROM r b WHERE b.joint = a.joint
        AND b.consultant = a.consultant AND date_diff('day', b.op_date, a.op_date) BETWEEN 1 AND 365) END AS consultant_365d,
    CASE WHEN op_date IS NOT NULL AND unit IS NOT NULL THEN (SELECT count(*) FROM r b WHERE b.joint = a.joint
        AND b.unit = a.unit AND date_diff('day', b.op_date, a.op_date) BETWEEN 1 AND 365) END AS unit_365d
FROM r a
"""


def revision_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """How practised the consultant and the unit were at each revision: their revisions of that joint in the year before."""
    return rg.caseload(rg.clean_revisions(Sources(spark, data_dir).joint_revisions))


# Scores and quality of life around first revisions; the questionnaires are those of the revision operations.
REVISION_SCORE_DISTRIBUTION_SQL = f"""
WITH linked AS ({LINK_FIRST_REVISION_SQL.replace("FROM prom_records)", "FROM revision_proms)")}),
knee_reasons AS ({REVISION_REASON_SQL}),
hip_reasons AS (
    SELECT revision_procedure_id, CASE WHEN ind_rev_other = '1' THEN 'Other' WHEN ind_rev_pain = '1' THEN 'Unexplained pain'
        WHEN ind_rev_periprosthetic_fracture = '1' THEN 'Fracture'
        WHEN '1' IN (ind_rev_dislocation, ind_rev_instability, ind_rev_dissociation_of_liner) THEN 'Dislocation/Instability'
        WHEN '1' IN (ind_rev_wear, ind_rev_implant_fracture) THEN 'Component Wear/Breakage'
        WHEN '1' IN (ind_rev_aseptic_loosening, ind_rev_lysis) THEN 'Loosening/Lysis'
        WHEN ind_rev_adverse_soft_tissue_reaction = '1' THEN 'Adverse soft tissue reaction'
        WHEN '1' IN (ind_rev_malalignment, ind_rev_incorrect_sizing) THEN 'Malalignment/Size mismatch'
        WHEN ind_rev_infection = '1' THEN 'Infection' ELSE 'Other' END AS reason
    FROM joint_revisions LEFT JOIN hip_revision_details USING (revision_procedure_id)),
answers AS (
    SELECT l.joint, CASE l.joint WHEN 'hip' THEN h.reason ELSE k.reason_group END AS grp, CAST(p.q1_score AS DOUBLE) AS s1,
        CAST(p.q2_score AS DOUBLE) AS s2, CASE WHEN NOT isnan(p.q1_eq5d_index) THEN p.q1_eq5d_index END AS u1,
        CASE WHEN NOT isnan(p.q2_eq5d_index) THEN p.q2_eq5d_index END AS u2
    FROM linked l JOIN revision_proms p USING (proms_serial_no) JOIN knee_reasons k USING (revision_procedure_id)
    JOIN hip_reasons h USING (revision_procedure_id)),
grouped AS (SELECT * FROM answers UNION ALL SELECT * REPLACE ('Overall' AS grp) FROM answers),
measured AS (
    SELECT joint, grp, 'score_before' AS measure, s1 AS value FROM grouped UNION ALL SELECT joint, grp, 'score_after', s2 FROM grouped
    UNION ALL SELECT joint, grp, 'score_change', s2 - s1 FROM grouped UNION ALL SELECT joint, grp, 'utility_before', u1 FROM grouped
    UNION ALL SELECT joint, grp, 'utility_after', u2 FROM grouped UNION ALL SELECT joint, grp, 'utility_change', u2 - u1 FROM grouped)
SELECT joint, grp, measure, count(*) AS n, count(*) - count(value) AS missing, avg(value) AS mean, stddev_samp(value) AS sd,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
FROM measured GROUP BY ALL
"""


def revision_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint scores and quality of life before and after first revisions: means, medians and quartiles per reason."""
    study = Study(spark, data_dir)
    return oc.score_distribution(study.stage("revision_answers", study.revision_answers()))


def revised_partial_knee_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What follows the revision of a partial knee: re-revision, death, complications and stay, by type of partial knee."""
    study = Study(spark, data_dir)
    cohort = oc.with_next_revision(oc.revised_partial_knees(study.sequenced(), study.primaries()), study.sequenced())
    linked = lk.attach_episode(lk.attach_deaths(cohort, study.deaths()), ["revision_procedure_id"], study.working())
    return oc.partial_knee_outcomes(study.stage("revised_partial_knees", linked))


# Lengths of stay of linked first revisions per episode and per spell.
STAY_BY_EPISODE_AND_SPELL_SQL = f"""
WITH {_SPELL_SUMMARY_CTE},
linked AS ({LINK_FIRST_REVISION_SQL}),
reasons AS ({REVISION_REASON_SQL}),
cohort AS (SELECT l.*, r.reason_group FROM linked l JOIN reasons r USING (revision_procedure_id) WHERE epikey IS NOT NULL),
lengths AS (
    SELECT DISTINCT revision_procedure_id, reason_group, 'episode' AS level, date_diff('day', e.epistart, e.epiend) AS days
    FROM cohort c JOIN clean e ON e.epikey = c.epikey AND e.study_id = c.nn_nid
    UNION ALL
    SELECT revision_procedure_id, reason_group, 'spell', date_diff('day', s.admidate_filled, s.disdate)
    FROM cohort c JOIN spell_summary s ON s.first_epikey = c.epikey AND s.study_id = c.nn_nid),
grouped AS (
    SELECT reason_group AS grp, level, days FROM lengths WHERE days >= 0
    UNION ALL SELECT 'Overall', level, days FROM lengths WHERE days >= 0)
SELECT grp, level, count(*) AS n, round_even(avg(days), 0) AS mean, quantile_cont(CAST(days AS DOUBLE), 0.5) AS median,
    round_even(quantile_cont(CAST(days AS DOUBLE), 0.25), 0) AS q1, round_even(quantile_cont(CAST(days AS DOUBLE), 0.75), 0) AS q3,
    CAST(max(days) AS INTEGER) AS max
FROM grouped GROUP BY grp, level
"""


def stay_by_episode_and_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay of linked first revisions, per consultant episode and per hospital spell."""
    study = Study(spark, data_dir)
    spells = study.episodes.kept_spell_summary()  # kept before the linkage, which makes its chains from it
    return oc.stay_by_level(study.linked_first_revision(), study.episodes.best_replacements(), spells)


# Study flow of primaries from the registry export to complete questionnaires.
PRIMARY_LINKAGE_ATTRITION_SQL = f"""
WITH {_FIRST_PRIMARIES_CTE},
linked AS ({LINK_FIRST_PRIMARY_SQL}),
answers AS ({PROM_RECORDS_CLEAN_SQL}),
steps AS (
    SELECT joint, 1 AS step, 'supplied' AS label, count(*) AS remaining FROM joint_primaries GROUP BY joint
    UNION ALL SELECT j.joint, 2, 'first', (SELECT count(*) FROM first_primaries f WHERE f.joint = j.joint) FROM (SELECT DISTINCT joint FROM joint_primaries) j
    UNION ALL SELECT j.joint, s.step, s.label, (SELECT count(*) FROM linked l WHERE l.joint = j.joint AND (s.step < 4 OR epikey IS NOT NULL)
            AND (s.step < 5 OR proms_serial_no IS NOT NULL) AND (s.step < 6 OR proms_serial_no IN (SELECT proms_serial_no FROM answers WHERE cca)))
        FROM (SELECT DISTINCT joint FROM joint_primaries) j, (VALUES (3, 'alive'), (4, 'episode'), (5, 'questionnaire'), (6, 'complete')) s(step, label))
SELECT joint, step, label, remaining, coalesce(lag(remaining) OVER (PARTITION BY joint ORDER BY step) - remaining, 0) AS excluded FROM steps
"""


def primary_linkage_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many primaries remain after each selection and linkage step, per joint."""
    study = Study(spark, data_dir)
    return oc.primary_attrition(study.primaries(), lk.first_primary_cohort(study.primaries()), study.linked_first_primary(), study.proms())


# First primaries with their questionnaire's gain, judged by 8 points for hips and 7 for knees.
PRIMARY_RESPONDER_THRESHOLDS_SQL = f"""
WITH linked AS ({LINK_FIRST_PRIMARY_SQL}),
complete AS (SELECT DISTINCT proms_serial_no, epikey, change FROM ({PROM_RECORDS_CLEAN_SQL}) WHERE cca)
SELECT l.primary_procedure_id, l.joint, l.proms_serial_no, l.change,
    CASE WHEN c.change >= CASE l.joint WHEN 'hip' THEN 8 WHEN 'knee' THEN 7 END THEN 'Yes'
         WHEN c.change < CASE l.joint WHEN 'hip' THEN 8 WHEN 'knee' THEN 7 END THEN 'No' ELSE '(Missing)' END AS mic01
FROM linked l LEFT JOIN complete c ON c.proms_serial_no = l.proms_serial_no AND c.epikey = l.epikey AND c.change = l.change
"""


def primary_responder_thresholds(spark: SparkSession, data_dir: str, thresholds: Mapping[str, int] = PRIMARY_THRESHOLDS) -> DataFrame:
    """Responders among first primaries by the least gain that counts for their joint."""
    linked = Study(spark, data_dir).linked_first_primary()
    least = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))[F.col("joint")]
    gained = responder(F.col("change"), F.when(F.col("cca"), "1"), least)
    return linked.select("primary_procedure_id", "joint", "proms_serial_no", "change", gained.alias("mic01"))
