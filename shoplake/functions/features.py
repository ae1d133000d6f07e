"""Column expressions behind the user and order feature tables.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Czech letters with diacritics and the plain letters they fold to,
# position by position (lower case, then capitals).
ACCENTED = "áéěůúóíýžščřďťňÁÉĚŮÚÓÍÝŽŠČŘĎŤŇ"
PLAIN = "aeeuuoiyzscrdtnAEEUUOIYZSCRDTN"

# Region names after folding, in sorted order; the first one, the capital,
# is the omitted base category of the dummies.
REGION_BASE = "Hlavni mesto Praha"
REGIONS = ["Jihocesky", "Jihomoravsky", "Karlovarsky", "Kralovehradecky", "Liberecky",
           "Moravskoslezsky", "Olomoucky", "Pardubicky", "Plzensky", "Stredocesky", "Ustecky",
           "Vysocina", "Zlinsky"]

WEEKDAYS = list(range(2, 8))     # dayofweek 1 (Sunday) is the base
MONTHS = list(range(2, 13))      # January is the base
# Time-of-day bands as [first hour, last hour + 1); night is the base.
TIMES_OF_DAY = {"morning": (6, 10), "day": (10, 17), "evening": (17, 22)}


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 when it fails or is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def birth_year(birth_number: Column, as_of_year: int = 2024) -> Column:
    """Birth year from the first two digits: 1900s above the as-of two-digit year."""
    yy = F.substring(birth_number, 1, 2).try_cast("int")
    cutoff = as_of_year % 100
    return F.when(yy > cutoff, yy + 1900).otherwise(yy + 2000)


def age_band_flags(birth_number: Column, as_of_year: int = 2024) -> dict[str, Column]:
    """is_child (age <= 12), is_teenager (13-18), is_adult (19-65); seniors are all 0."""
    age = F.lit(as_of_year) - birth_year(birth_number, as_of_year)
    return {"is_child": flag(age <= 12),
            "is_teenager": flag(age.between(13, 18)),
            "is_adult": flag(age.between(19, 65))}


def is_woman(birth_number: Column) -> Column:
    """Women's birth numbers add 50 to the month (characters 3-4)."""
    return flag(F.substring(birth_number, 3, 2).try_cast("int") > 12)


def normalize_region(region: Column) -> Column:
    """Fold accents, then drop the words " kraj" and "Kraj " (case sensitive)."""
    folded = F.translate(region, ACCENTED, PLAIN)
    return F.replace(F.replace(folded, F.lit(" kraj"), F.lit("")), F.lit("Kraj "), F.lit(""))


def region_dummies(region: Column, prefix: str = "administrative_unit") -> dict[str, Column]:
    """One INT column per non-base region; NULL or unknown regions give zeros."""
    norm = normalize_region(region)
    return {f"{prefix}_{name}": flag(norm == F.lit(name)) for name in REGIONS}


def time_flags(ts: Column) -> dict[str, Column]:
    """Weekday, month and time-of-day dummies of a timestamp; NULL gives zeros."""
    dow, month, hour = F.dayofweek(ts), F.month(ts), F.hour(ts)
    out = {f"dayofweek_{k}": flag(dow == k) for k in WEEKDAYS}
    out.update({f"month_{k}": flag(month == k) for k in MONTHS})
    out.update({f"timeofday_{name}": flag((hour >= lo) & (hour < hi))
                for name, (lo, hi) in TIMES_OF_DAY.items()})
    return out


ORDER_FLAGS = ([f"dayofweek_{k}" for k in WEEKDAYS] + [f"month_{k}" for k in MONTHS]
               + [f"timeofday_{name}" for name in TIMES_OF_DAY])
USER_FEATURES = (["total_orders_value", "is_vip", "is_child", "is_teenager", "is_adult", "is_woman"]
                 + [f"administrative_unit_{r}" for r in REGIONS])
MODEL_FEATURES = ORDER_FLAGS + USER_FEATURES
