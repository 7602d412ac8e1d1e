"""Revision reasons where several flags compete; the rows are made up for the test."""

from __future__ import annotations

from arthrolink.plans.registry import hip_reasons, partial_knee_reasons

FLAGS = [
    "infection", "malalignment", "aseptic_loosening", "lysis", "wear", "implant_fracture", "instability", "dislocation",
    "periprosthetic_fracture", "progressive_arthritis", "stiffness", "pain", "other",
]
SCHEMA = "revision_procedure_id long, joint string, " + ", ".join(f"ind_rev_{f} string" for f in FLAGS)


def _revision(number: int, joint: str, *flags: str) -> tuple:
    return (number, joint, *("1" if f in flags else "NULL" for f in FLAGS))


def test_hip_reasons(spark):
    revisions = spark.createDataFrame(
        [_revision(1, "hip", "infection", "wear"), _revision(2, "hip", "stiffness"), _revision(3, "hip", "infection"), _revision(4, "knee", "pain")], SCHEMA
    )
    kinds = ("adverse_soft_tissue_reaction", "dissociation_of_liner", "incorrect_sizing")
    details = spark.createDataFrame([(3, "1", "0", None)], "revision_procedure_id long, " + ", ".join(f"ind_rev_{k} string" for k in kinds))
    found = {r.revision_procedure_id: (r.reason, r.reason_rank) for r in hip_reasons(revisions, details).collect()}
    assert found == {1: ("Component Wear/Breakage", 5), 2: ("Other", 9), 3: ("Adverse soft tissue reaction", 3)}


def test_partial_knee_reasons(spark):
    revisions = spark.createDataFrame([_revision(1, "knee", "infection", "lysis", "malalignment"), _revision(2, "knee", "stiffness", "pain")], SCHEMA)
    rows = [(10, 1, "Unicondylar knee"), (11, 2, "Patellofemoral knee"), (12, None, "Unicondylar knee"), (13, 99, "Unicondylar knee"), (14, 1, "Total knee")]
    primaries = spark.createDataFrame(rows, "primary_procedure_id long, revision_procedure_id long, primary_patient_procedure string")
    found = {r.primary_procedure_id: (r.unit_type, r.reason, r.reason_rank) for r in partial_knee_reasons(primaries, revisions).collect()}
    assert found == {10: ("UKR", "Loosening/Lysis", 3), 11: ("PFJR", "Unexplained pain", 8), 12: ("UKR", None, None), 13: ("UKR", "Other", 9)}
