"""Catalan open-data contract records (GENCAT) to contracts rows.

Every landed value is text.  All decoding is column expressions in one
projection, so normalisation never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions import jsonish as J
from licita.functions.text import (
    blank_to_null, lookup, parse_count, parse_decimal, strip_ws, to_local_timestamp, yes_no_flag,
)
from licita.operators.contracts import ARRIVAL, conform

SOURCE = "ES_GENCAT"
REQUIRED = ("codi_expedient", "codi_organ")

DATE_COLUMNS = (
    "data_publicacio_anunci", "data_publicacio_licitacio", "data_publicacio_adjudicacio",
    "data_publicacio_formalitzacio", "data_publicacio_contracte",
)


def clean_values(df: DataFrame) -> DataFrame:
    """Typed amounts, offer count, update time and aggregation flag."""
    return df.select(
        "page", "position",
        parse_decimal("valor_estimat_contracte").alias("valor_estimat"),
        parse_decimal("pressupost_base_licitacio").alias("pressupost"),
        parse_decimal("import_adjudicacio_sense").alias("import_sense"),
        parse_count("ofertes_rebudes").alias("ofertes"),
        to_local_timestamp(blank_to_null("updated_at")).alias("updated_at"),
        yes_no_flag("es_agregada").alias("es_agregada"),
    )


def harmonize(df: DataFrame) -> DataFrame:
    """Shared codes for nature, concession flag, procedure, authority and notice type."""
    return df.select(
        "page", "position",
        lookup(rules.GENCAT_NATURES, "tipus_contracte").alias("contract_nature"),
        F.coalesce(F.col("tipus_contracte").isin(*rules.GENCAT_CONCESSIONS), F.lit(False)).alias("is_concession"),
        lookup(rules.GENCAT_PROCEDURES, "procediment").alias("procedure_type"),
        lookup(rules.GENCAT_AUTHORITY_TYPES, "nom_ambit").alias("authority_type"),
        lookup(rules.GENCAT_NOTICE_TYPES, "fase_publicacio").alias("notice_type"),
    )


def derive_status(resultat: Column, fase: Column) -> Column:
    """Lifecycle status by ordered rules over the result and the publication phase."""
    def eq_any(c: Column, values) -> Column:
        return F.coalesce(c.isin(*values), F.lit(False))

    def either(v: str) -> Column:
        return eq_any(resultat, [v]) | eq_any(fase, [v])

    return (F.when(eq_any(resultat, rules.GENCAT_DESERTED_RESULTS), F.lit("deserted"))
            .when(eq_any(resultat, rules.GENCAT_CANCELLED_RESULTS) | eq_any(fase, rules.GENCAT_CANCELLED_PHASES),
                  F.lit("cancelled"))
            .when(either(rules.GENCAT_FORMALIZED), F.lit("formalized"))
            .when(either(rules.GENCAT_AWARDED), F.lit("awarded"))
            .when(eq_any(fase, rules.GENCAT_EVALUATION_PHASES), F.lit("evaluation"))
            .when(eq_any(fase, rules.GENCAT_PRIOR_PHASES), F.lit("prior-notice"))
            .when(eq_any(fase, rules.GENCAT_AGGREGATED_PHASES), F.lit("formalized"))
            .otherwise(F.lit("announced")))


def lifecycle_dates(df: DataFrame) -> DataFrame:
    """Published: first announcement, else tender publication.  Updated: latest of five dates."""
    ts = {c: to_local_timestamp(c) for c in DATE_COLUMNS}
    return df.withColumns({
        "date_published": F.coalesce(ts["data_publicacio_anunci"], ts["data_publicacio_licitacio"]),
        "date_updated": F.greatest(*ts.values()),
    })


# 'N any/anys' and 'M mes/mesos' parts of a Catalan duration, either optional;
# a trailing days part is ignored.
_YEARS_MONTHS = r"(?i)^\s*(?:(\d+)\s*anys?)?\s*(?:(\d+)\s*mes(?:os)?)?\s*(?:\d+\s*dies?)?\s*$"


def _months(years: Column, months: Column) -> Column:
    """12 months for each year, and the months; null beyond what an integer holds."""
    whole = F.coalesce(years.try_cast("bigint"), F.lit(0)) * 12 + F.coalesce(months.try_cast("bigint"), F.lit(0))
    return whole.try_cast("int")


def end_of_term(start: Column, months: Column) -> Column:
    """``start`` plus ``months``, clamped to the month's end; null without either or beyond the year 9999."""
    within = (months != 0) & (months <= (9999 - F.year(start)) * 12)
    return F.when(within, F.add_months(start, F.when(within, months)))


def duration_months(c: Column | str) -> Column:
    """Months of a free-text duration: a bare integer, 'N anys M mesos', 'N MON' or 'N ANN'."""
    s = strip_ws(c)
    years = F.regexp_extract(s, _YEARS_MONTHS, 1)
    months = F.regexp_extract(s, _YEARS_MONTHS, 2)
    ym = (F.when(s.rlike(_YEARS_MONTHS) & ((years != "") | (months != "")),
                 _months(years, months)))
    unit = F.regexp_extract(s, r"^(\d+)\s+(MON|ANN)$", 2)
    num = F.regexp_extract(s, r"^(\d+)\s+(MON|ANN)$", 1).try_cast("int")
    return (F.when(s.rlike(r"^\d+$"), s.try_cast("int"))
            .when(unit == "MON", num)
            .when(unit == "ANN", _months(num, F.lit(0)))
            .otherwise(ym))


def contract_term(df: DataFrame) -> DataFrame:
    """Start date (formalisation, else award), months and end date (start + months, clamped)."""
    start = F.coalesce(to_local_timestamp("data_formalitzacio_contracte").cast("date"),
                       to_local_timestamp("data_adjudicacio_contracte").cast("date"))
    months = duration_months("durada_contracte")
    return df.withColumns({
        "start_date": start,
        "months": months,
        "end_date": end_of_term(start, months),
    })


def link_url(c: Column | str) -> Column:
    """The publication link: a JSON string as is, or an object's 'url'; anything else null."""
    v = J.variant(c)
    return F.when(J.is_string(v), J.as_string(v)).when(J.is_object(v), J.as_string(v, "$.url"))


def cpv_list(c: Column | str) -> Column:
    """'||'-separated codes in order, blanks dropped; null gives an empty list."""
    parts = F.transform(F.split(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")), r"\|\|"),
                        strip_ws)
    return F.filter(parts, lambda x: x != "")


def normalize(raw: DataFrame) -> DataFrame:
    """Contracts columns for each record having both required ids (repeats kept).

    The arrival order (page, position) is carried for the merge.
    """
    t = {c: blank_to_null(c) for c in raw.columns if c not in ("page", "position")}
    expedient, organ = t["codi_expedient"], t["codi_organ"]
    dates = {c: to_local_timestamp(t[c]) for c in DATE_COLUMNS}
    out = raw.where(expedient.isNotNull() & organ.isNotNull()).select(
        F.concat(expedient, F.lit("/"), organ).alias("source_id"),
        F.coalesce(t["numero_lot"], F.lit("0")).alias("lot_number"),
        expedient.alias("reference_number"),
        link_url("enllac_publicacio").alias("source_url"),
        derive_status(t["resultat"], t["fase_publicacio"]).alias("status"),
        lookup(rules.GENCAT_NATURES, t["tipus_contracte"]).alias("contract_nature"),
        F.coalesce(t["tipus_contracte"].isin(*rules.GENCAT_CONCESSIONS), F.lit(False)).alias("is_concession"),
        t["tipus_contracte"].alias("contract_type_original"),
        lookup(rules.GENCAT_PROCEDURES, t["procediment"]).alias("procedure_type"),
        lookup(rules.GENCAT_NOTICE_TYPES, t["fase_publicacio"]).alias("notice_type"),
        t["objecte_contracte"].alias("contract_title"),
        t["denominacio"].alias("lot_title"),
        t["durada_contracte"].alias("contract_duration"),
        t["nom_organ"].alias("contracting_authority"),
        organ.alias("authority_id"),
        lookup(rules.GENCAT_AUTHORITY_TYPES, t["nom_ambit"]).alias("authority_type"),
        t["codi_dir3"].alias("authority_dir3"),
        t["lloc_execucio"].alias("place_of_execution"),
        t["codi_nuts"].alias("nuts_code"),
        parse_decimal(t["valor_estimat_contracte"]).alias("estimated_value"),
        parse_decimal(t["pressupost_base_licitacio"]).alias("base_budget"),
        t["denominacio_adjudicatari"].alias("awardee"),
        t["identificacio_adjudicatari"].alias("awardee_id"),
        parse_decimal(t["import_adjudicacio_sense"]).alias("award_value"),
        parse_decimal(t["import_adjudicacio_amb_iva"]).alias("award_value_with_tax"),
        parse_count(t["ofertes_rebudes"]).alias("num_offers"),
        F.coalesce(dates["data_publicacio_anunci"], dates["data_publicacio_licitacio"]).alias("date_published"),
        F.greatest(*dates.values()).alias("date_updated"),
        to_local_timestamp(t["data_adjudicacio_contracte"]).cast("date").alias("date_awarded"),
        to_local_timestamp(t["data_formalitzacio_contracte"]).cast("date").alias("date_contract_start"),
        yes_no_flag(F.coalesce(t["financament_europeu_cedilla"], t["financament_europeu"])).alias("eu_funded"),
        yes_no_flag(t["es_agregada"]).alias("is_aggregated"),
        cpv_list("codi_cpv").alias("cpv_codes"),
        F.struct(F.col("page"), F.col("position")).alias(ARRIVAL),
        "page", "position", "updated_at",
    )
    return out


def to_contracts(raw: DataFrame) -> DataFrame:
    return conform(normalize(raw), SOURCE, "ES")
