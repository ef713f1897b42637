"""Portuguese contract sheet rows (BASE) to contracts rows.

Multi-line cells (contract types, awardees, CPVs, bidders) are split into
arrays and reduced with higher-order functions inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions.text import lookup, round_money, strip_ws
from licita.operators.contracts import ARRIVAL, conform

SOURCE = "PT_BASE"
REQUIRED = ("idcontrato",)


def _lines(c: Column | str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.split(F.coalesce(x, F.lit("")), r"\r?\n")


def split_parties(c: Column | str) -> Column:
    """struct(names, ids) from 'id - name' lines: names and ids each joined by ' | '.

    A line splits at its first ' - '; with none it is all name.  An id '-'
    counts as none.  No lines, or no ids, gives null.
    """
    lines = F.filter(_lines(c), lambda s: strip_ws(s) != "")
    parts = F.transform(lines, lambda s: F.split(s, " - ", 2))
    names = F.transform(parts, lambda p: strip_ws(F.when(F.size(p) == 2, p[1]).otherwise(p[0])))
    ids = F.filter(F.transform(parts, lambda p: F.when(F.size(p) == 2, strip_ws(p[0]))),
                   lambda i: i.isNotNull() & (i != "-") & (i != ""))
    return F.struct(
        F.when(F.size(names) > 0, F.array_join(names, " | ")).alias("names"),
        F.when(F.size(ids) > 0, F.array_join(ids, " | ")).alias("ids"),
    )


def split_authority(c: Column | str) -> Column:
    """struct(id, name) of 'id - name'; with no separator all of it is the name."""
    p = F.split(F.col(c) if isinstance(c, str) else c, " - ", 2)
    return F.struct(F.when(F.size(p) == 2, strip_ws(p[0])).alias("id"),
                    strip_ws(F.when(F.size(p) == 2, p[1]).otherwise(p[0])).alias("name"))


def cpv_codes(c: Column | str) -> Column:
    """First token of each line whose first token starts with a digit, check digit kept."""
    firsts = F.transform(_lines(c), lambda s: F.get(F.split(strip_ws(s), r"\s+"), 0))
    return F.filter(firsts, lambda t: t.rlike(r"^\d"))


def count_bidders(c: Column | str) -> Column:
    """Number of non-blank lines; a null or all-blank list gives null, not 0."""
    n = F.size(F.filter(_lines(c), lambda s: strip_ws(s) != ""))
    return F.when(n > 0, n)


def normalize(df: DataFrame, url_prefix: str = rules.BASE_URL_PREFIX, dated_only: bool = True) -> DataFrame:
    """Contracts columns per sheet row; undated rows dropped unless ``dated_only`` is false."""
    rows = df.where(F.col("dataPublicacao").isNotNull()) if dated_only else df
    types = F.filter(_lines("tipoContrato"), lambda s: s != "")
    first_type = F.get(_lines("tipoContrato"), 0)
    parties = split_parties("adjudicatarios")
    authority = split_authority("adjudicante")
    days = F.col("prazoExecucao")
    return rows.select(
        F.col("idcontrato").cast("string").alias("source_id"),
        F.lit("0").alias("lot_number"),
        F.col("idprocedimento").cast("string").alias("reference_number"),
        F.concat(F.lit(url_prefix), F.col("idcontrato").cast("string")).alias("source_url"),
        F.lit("formalized").alias("status"),
        lookup({k: v[0] for k, v in rules.BASE_NATURES.items() if v[0]}, first_type).alias("contract_nature"),
        F.coalesce(first_type.isin(*[k for k, v in rules.BASE_NATURES.items() if v[1]]), F.lit(False))
        .alias("is_concession"),
        F.when(F.size(types) > 0, F.array_join(types, "; ")).alias("contract_type_original"),
        lookup(rules.BASE_PROCEDURES, "tipoprocedimento").alias("procedure_type"),
        F.lit("can-standard").alias("notice_type"),
        F.col("objectoContrato").alias("contract_title"),
        F.when(days != 0, F.concat(days.cast("string"), F.lit(" days"))).alias("contract_duration"),
        authority["name"].alias("contracting_authority"),
        authority["id"].alias("authority_id"),
        F.col("LocalExecucao").alias("place_of_execution"),
        round_money("precoBaseProcedimento").alias("base_budget"),
        parties["names"].alias("awardee"),
        parties["ids"].alias("awardee_id"),
        round_money("precoContratual").alias("award_value"),
        count_bidders("concorrentes").alias("num_offers"),
        F.col("dataPublicacao").alias("date_published"),
        F.col("dataPublicacao").alias("date_updated"),
        F.col("dataDecisaoAdjudicacao").cast("date").alias("date_awarded"),
        F.col("dataCelebracaoContrato").cast("date").alias("date_contract_start"),
        cpv_codes("CPV").alias("cpv_codes"),
        F.struct(F.col("sheet_year")).alias(ARRIVAL),
        "idcontrato", "sheet_year",
    )


def to_contracts(df: DataFrame, url_prefix: str = rules.BASE_URL_PREFIX) -> DataFrame:
    return conform(normalize(df, url_prefix), SOURCE, "PT")
