"""Derived clinical fields as column expressions.

Each function returns a :class:`~pyspark.sql.Column`; none of them touches data by itself.
Lookup values that define the published groupings are stated together as plain constants.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from arthrolink.functions.nulls import isin_ns

# Admission method codes that are letters, recoded to numbers: 2A, 2B, 2C, 2D -> 66, 67, 68, 69.
ADMIMETH_RECODE = {"2A": "66", "2B": "67", "2C": "68", "2D": "69"}
# Codes meaning "not known" in admission method, source and discharge destination.
UNKNOWN_ADMISSION_CODES = ("98", "99")
# Admission source / discharge destination: another hospital provider.
TRANSFER_PLACES = (51, 52, 53)
# Admission methods that are transfers between providers.
TRANSFER_METHODS = (67, 81)
# Discharge methods meaning "not applicable" (still in hospital) or "not known".
OPEN_DISCHARGE_METHODS = ("8", "9")

# Ethnic category letter -> five groups; anything else is "Not specified".
ETHNIC_GROUPS = {
    "A": "White", "B": "White", "C": "White",
    "D": "Mixed", "E": "Mixed", "F": "Mixed", "G": "Mixed",
    "H": "Asian/Asian British", "J": "Asian/Asian British", "K": "Asian/Asian British", "L": "Asian/Asian British",
    "M": "Black/Black British", "N": "Black/Black British", "P": "Black/Black British",
    "R": "Chinese/Other", "S": "Chinese/Other",
}
NOT_SPECIFIED = "Not specified"

# Deprivation decile text (first letter upper, rest lower) -> five bands, as assigned in the source analysis.
DEPRIVATION_BANDS = {
    "Most deprived 10%": "Most deprived 20%",
    "More deprived 40-50%": "Most deprived 20%",
    "More deprived 20-30%": "More deprived 20-40%",
    "More deprived 30-40%": "More deprived 20-40%",
    "More deprived 10-20%": "Middle group",
    "Less deprived 40-50%": "Middle group",
    "Less deprived 30-40%": "Less deprived 20-40%",
    "Less deprived 20-30%": "Less deprived 20-40%",
    "Less deprived 10-20%": "Least deprived 20%",
    "Least deprived 10%": "Least deprived 20%",
}

# Comorbidity groups whose flag is dropped when a dominating group is present: (dominated, dominating).
CCI_SUPPRESS = (("cm11", "cm15"),)


def map_values(col: Column, mapping: Mapping[str, str], default=None) -> Column:
    """Look a value up in a small literal mapping; ``default`` (a value or Column) when absent."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v)))
    if expr is None:
        return F.lit(default) if not isinstance(default, Column) else default
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Value of the first rule whose condition is true (conditions are evaluated in order)."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def firstup(col: Column) -> Column:
    """First letter upper case, the rest lower case (unlike ``initcap``, which works per word)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 20)))


def admission_method(col: Column) -> Column:
    """Admission method as int: letters 2A-2D recoded to 66-69, 98/99 and unparsable as NULL."""
    recoded = map_values(col, ADMIMETH_RECODE, default=col)
    return F.when(recoded.isin(list(UNKNOWN_ADMISSION_CODES)), F.lit(None)).otherwise(recoded).try_cast("int")


def coded_place(col: Column) -> Column:
    """Admission source or discharge destination as int, 98/99 and unparsable as NULL."""
    return F.when(col.isin(list(UNKNOWN_ADMISSION_CODES)), F.lit(None)).otherwise(col).try_cast("int")


def transit(admisorc: Column, admimeth: Column, disdest: Column) -> Column:
    """Transfer pattern of an episode.

    1 discharged to another provider only; 2 admitted by transfer and discharged to another provider;
    3 admitted by transfer only; 0 neither.  A NULL code counts as not a transfer code.
    """
    src = isin_ns(admisorc, TRANSFER_PLACES)
    meth = isin_ns(admimeth, TRANSFER_METHODS)
    dst = isin_ns(disdest, TRANSFER_PLACES)
    came = src | meth
    return (
        F.when(~src & dst & ~meth, 1)
        .when(came & dst, 2)
        .when(came & ~dst, 3)
        .otherwise(0)
    )


def admission_filled(admidate: Column, epistart: Column, epiorder: Column, admimeth: Column, admisorc: Column) -> Column:
    """Admission date, else episode start for a first episode that is not a transfer in."""
    not_transfer = ~isin_ns(admimeth, TRANSFER_METHODS) & ~isin_ns(admisorc, TRANSFER_PLACES)
    return F.coalesce(admidate, F.when((epiorder == 1) & not_transfer, epistart))


def ethnic_group(ethnos: Column) -> Column:
    """Ethnic code letter (trimmed) to five groups, else "Not specified"."""
    return map_values(F.trim(ethnos), ETHNIC_GROUPS, default=NOT_SPECIFIED)


def deprivation_band(decile: Column) -> Column:
    """Deprivation decile text to five bands; NULL, blank text or the token NULL is "Not specified", unknown text NULL."""
    norm = firstup(F.trim(decile))
    return F.when(decile.isNull() | norm.isin("", "Null"), F.lit(NOT_SPECIFIED)).otherwise(map_values(norm, DEPRIVATION_BANDS))


def asa_grade(asa: Column) -> Column:
    """ASA grade text to '1', '2' or '3+' (anything else, including NULL, is '3+')."""
    return F.when(asa.isin("1", "2"), asa).otherwise(F.lit("3+"))


def index_band(score: Column, missing: str | None = None) -> Column:
    """Comorbidity index band: '0' or '1+'; ``missing`` label (or NULL) when the score is NULL."""
    band = F.when(score == 0, F.lit("0")).when(score > 0, F.lit("1+"))
    return band if missing is None else F.when(score.isNull(), F.lit(missing)).otherwise(band)


def items_complete(items: Iterable[Column], missing: int = 9) -> Column:
    """'0' if any questionnaire item equals the missing code, else '1' (NULL items are ignored)."""
    hit = F.lit(False)
    for c in items:
        hit = hit | F.coalesce(c == missing, F.lit(False))
    return F.when(hit, F.lit("0")).otherwise(F.lit("1"))


def responder(change: Column, complete: Column, threshold: int | Column = 6) -> Column:
    """'Yes' if the score change reaches the threshold on a complete form, 'No' below it, else '(Missing)'."""
    ok = complete == "1"
    return F.when(ok & (change >= threshold), "Yes").when(ok & (change < threshold), "No").otherwise("(Missing)")


def dichotomise(col: Column, yes_below: int, no_values: Sequence[int]) -> Column:
    """'Yes' below a cut, 'No' for the listed values, '(Missing)' otherwise."""
    return F.when(col < yes_below, "Yes").when(col.isin(list(no_values)), "No").otherwise("(Missing)")


def wilson_bounds(x: Column, n: Column, z: float = 1.959964) -> tuple[Column, Column]:
    """Wilson score interval for a proportion x/n."""
    p = x / n
    z2 = z * z
    centre = p + z2 / (2 * n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    denom = 1 + z2 / n
    return (centre - half) / denom, (centre + half) / denom
