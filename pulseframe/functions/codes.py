"""Code dictionaries and banding rules used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wastewater measure codes and the virus names reports show for them.
VIRUS_NAMES = {"covN2": "COVID-19", "fluA": "Influenza A", "fluB": "Influenza B", "rsv": "RSV"}

# Keywords that mark a school or child-care setting in outbreak institution types (any case).
SCHOOL_SETTING_KEYWORDS = ("school", "elementary", "secondary", "daycare", "child care", "childcare", "education")

# Age groups counted as pediatric, including two legacy labels kept as their own groups.
PEDIATRIC_AGE_GROUPS = ("0-4", "5-11", "12-19", "<20", "Under 20")

HOME_PHU_ID = "2236"
HOME_PHU_NAME_FRAGMENT = "lakeview region"
HOME_NETWORK = "Lakeview Healthcare"
HOME_REGION = "Lakeview"
HOME_REGION_NAME = "Lakeview Region"


def virus_name(code: Column) -> Column:
    """Virus name for a measure code; unknown codes pass through unchanged."""
    mapping = F.create_map(*[F.lit(x) for pair in VIRUS_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, code), code)


def wait_severity(minutes: Column) -> Column:
    """ED wait band: up to 60 Low, 120 Moderate, 240 High, else Critical (NULL too)."""
    return (F.when(minutes <= 60, "Low").when(minutes <= 120, "Moderate")
            .when(minutes <= 240, "High").otherwise("Critical"))


def viral_level(load: Column) -> Column:
    """Plain-language level of a rounded mean load: 50 Very High, 30 High, 15 Moderate, else Low."""
    return (F.when(load >= 50, "Very High").when(load >= 30, "High")
            .when(load >= 15, "Moderate").otherwise("Low"))


def wait_label(minutes: Column) -> Column:
    """'2h 37m' for an hour or more, '45m' under an hour, NULL for NULL."""
    hours = F.floor(minutes / 60).cast("bigint")
    return (F.when(minutes.isNull(), F.lit(None).cast("string"))
            .when(minutes >= 60, F.format_string("%dh %dm", hours, minutes - hours * 60))
            .otherwise(F.format_string("%dm", minutes)))


def short_hospital_name(name: Column) -> Column:
    """Display name: ' Hospital' removed and 'Lakeshore Memorial' shortened to 'LM'."""
    return F.replace(F.replace(name, F.lit(" Hospital"), F.lit("")), F.lit("Lakeshore Memorial"), F.lit("LM"))


def is_home_unit(phu_id: Column, phu_name: Column) -> Column:
    """True for the home health unit by id or by name; never NULL."""
    return F.coalesce(phu_id == HOME_PHU_ID, F.lit(False)) | F.coalesce(
        F.lower(phu_name).contains(HOME_PHU_NAME_FRAGMENT), F.lit(False))


def is_school_setting(institution_type: Column) -> Column:
    """True when the institution type names a school or child-care setting; NULL is False."""
    lowered = F.lower(institution_type)
    hit = F.lit(False)
    for keyword in SCHOOL_SETTING_KEYWORDS:
        hit = hit | lowered.contains(keyword)
    return F.coalesce(hit, F.lit(False))


def first_filled(*cols: Column) -> Column:
    """First value that is neither NULL nor ''; NULL when none is."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])
