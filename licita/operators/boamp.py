"""French gazette notices (BOAMP) to contracts rows.

Notices carry a long embedded JSON document (``donnees``) whose shape varies
by notice family.  It is parsed once to a VARIANT and read by path; no Python
runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions import jsonish as J
from licita.functions.text import MONEY, lookup, python_float, strip_ws
from licita.operators.contracts import ARRIVAL, conform

SOURCE = "FR_BOAMP"
REQUIRED = ("idweb",)


def classify_procedure(label: Column | str, keywords=rules.BOAMP_PROCEDURE_KEYWORDS) -> Column:
    """Procedure type from keywords of the lower-cased label; first hit wins; else null."""
    low = F.lower(F.col(label) if isinstance(label, str) else label)
    out = F.lit(None).cast("string")
    for words, code in reversed(list(keywords)):
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def keep_natures(df: DataFrame, natures: Sequence[str] = rules.BOAMP_KEPT_NATURES) -> DataFrame:
    """Notices of the natures the contracts table takes (exact, case-sensitive)."""
    return df.where(F.col("nature").isin(*natures))


def linked_source_id(nature: Column, annonce_lie: Column, idweb: Column) -> Column:
    """An award takes its first linked notice's id; every other notice keeps its own."""
    return F.coalesce(F.when(nature == "ATTRIBUTION", F.get(annonce_lie, 0)), idweb)


def _status(nature: Column) -> Column:
    return lookup({k: v[0] for k, v in rules.BOAMP_NATURE_CODES.items()}, nature)


def _notice_type(nature: Column) -> Column:
    return lookup({k: v[1] for k, v in rules.BOAMP_NATURE_CODES.items() if v[1]}, nature)


# ---------------------------------------------------------------------------
# Embedded JSON
# ---------------------------------------------------------------------------


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _truthy_text(v: Column) -> Column:
    """A variant as text when it is a non-empty string or a non-zero number; else null."""
    s = J.as_string(v)
    num_zero = J.is_number(v) & (F.try_variant_get(v, "$", "double") == 0)
    return F.when(v.isNotNull() & (J.vtype(v) != "VOID") & ~num_zero & (s != ""), s)


def _empty() -> Column:
    return F.array().cast("array<string>")


def _root_steps(df: DataFrame, i: int) -> DataFrame:
    """Read root ``_r{i}`` of the parsed document into ``_f{i}`` (a struct of its fields).

    The reads are layered over several projections that each reference the
    previous step's columns, which keeps every expression small.
    """
    r = F.col(f"_r{i}")
    initial = _get(r, "$.initial")
    df = df.withColumn(f"_init{i}", F.when(initial.isNotNull() & (J.vtype(initial) != "VOID"), initial)
                       .otherwise(r))
    init = F.col(f"_init{i}")
    dm = _get(init, "$.descriptionMarche")
    dm_truthy = J.is_object(dm) & (F.size(F.coalesce(F.try_variant_get(dm, "$", "map<string,variant>"),
                                                       F.create_map())) > 0)
    df = df.withColumn(f"_dsc{i}", F.when(dm_truthy, dm).otherwise(_get(init, "$.description")))
    d = F.col(f"_dsc{i}")
    df = df.withColumn(f"_desc{i}", F.when(J.is_object(d), d))
    desc = F.col(f"_desc{i}")
    df = df.withColumns({f"_cpv{i}": _get(desc, "$.CPV"), f"_lot{i}": _get(desc, "$.lot")})
    cpv, lot = F.col(f"_cpv{i}"), F.col(f"_lot{i}")
    comp = _get(cpv, "$.objetComplementaire")
    comp_list = (F.when(J.is_object(comp), F.array(_truthy_text(_get(comp, "$.classPrincipale"))))
                 .when(J.is_array(comp), F.transform(
                     F.try_variant_get(comp, "$", "array<variant>"),
                     lambda e: F.when(J.is_object(e), _truthy_text(_get(e, "$.classPrincipale"))))))
    head = F.array_compact(F.concat(F.array(_truthy_text(_get(cpv, "$.objetPrincipal.classPrincipale"))),
                                    F.coalesce(comp_list, _empty())))
    lot_cpv = _get(lot, "$.CPV")
    df = df.withColumns({
        f"_head{i}": F.when(J.is_object(cpv), head).otherwise(_empty()),
        f"_lotobj{i}": J.is_object(lot),
        f"_lotp{i}": F.when(J.is_object(lot) & J.is_object(lot_cpv),
                            _truthy_text(_get(lot_cpv, "$.objetPrincipal.classPrincipale"))),
        f"_est{i}": F.when(J.is_object(lot) & J.is_object(_get(lot, "$.estimationValeur")),
                           _truthy_text(_get(lot, "$.estimationValeur.valeur"))),
        f"_lieu{i}": _get(lot, "$.lieuCodeNUTS"),
        f"_duree{i}": _get(lot, "$.dureeLot"),
        f"_org{i}": _get(r, "$.organisme"),
    })
    head_c, lotp, lot_obj = F.col(f"_head{i}"), F.col(f"_lotp{i}"), F.col(f"_lotobj{i}")
    est, lieu, duree, org = F.col(f"_est{i}"), F.col(f"_lieu{i}"), F.col(f"_duree{i}"), F.col(f"_org{i}")
    d_from = _truthy_text(_get(duree, "$.dateACompterDu"))
    d_to = _truthy_text(_get(duree, "$.dateJusquau"))
    fields = F.struct(
        _truthy_text(_get(desc, "$.numeroReference")).alias("ref"),
        F.when(lotp.isNotNull() & ~F.array_contains(head_c, lotp), F.concat(head_c, F.array(lotp)))
        .otherwise(head_c).alias("cpvs"),
        F.when(python_float(est).isNotNull(), F.regexp_replace(F.trim(est), "_", "").try_cast(MONEY)).alias("est"),
        F.when(lot_obj, _truthy_text(_get(lot, "$.lieuExecutionLivraison"))).alias("place"),
        F.when(lot_obj & J.is_object(duree) & d_from.isNotNull() & d_to.isNotNull(),
               F.concat(d_from, F.lit(" to "), d_to)).alias("duration"),
        F.coalesce(F.when(lot_obj, _truthy_text(_get(lieu, "$.codeNUTS"))),
                   _truthy_text(_get(org, "$.codeNUTS"))).alias("nuts"),
    )
    tmp = [f"_{n}{i}" for n in ("init", "dsc", "desc", "cpv", "lot", "head", "lotobj", "lotp", "est", "lieu",
                               "duree", "org")]
    return df.withColumn(f"_f{i}", fields).drop(*tmp)


def with_notice_details(df: DataFrame, donnees: str = "donnees", name: str = "details") -> DataFrame:
    """Attach struct(reference_number, cpv_codes, estimated_value, place, duration, nuts_code).

    Roots are tried in order (top level, DSP, MARCHE), stopping at the first
    that yields a CPV; a later root overrides a field only with a value.
    Invalid or non-object JSON gives all nulls.
    """
    d = J.variant(donnees)
    out = df.withColumn("_v", d).withColumn("_doc", F.when(J.is_object(F.col("_v")), F.col("_v")))
    doc = F.col("_doc")
    out = out.withColumns({"_r0": doc, "_r1": _get(doc, "$.DSP"), "_r2": _get(doc, "$.MARCHE")})
    for i in range(3):
        out = _root_steps(out, i)
    r0, r1, r2 = F.col("_f0"), F.col("_f1"), F.col("_f2")
    out = out.withColumns({"_has0": F.size(r0["cpvs"]) > 0, "_has1": F.size(r1["cpvs"]) > 0,
                           "_has2": F.size(r2["cpvs"]) > 0})
    visit1 = ~F.col("_has0")
    visit2 = ~F.col("_has0") & ~F.col("_has1")

    def field(n: str) -> Column:
        return F.coalesce(F.when(visit2, r2[n]), F.when(visit1, r1[n]), r0[n])

    ok = doc.isNotNull()
    details = F.struct(
        F.when(ok, field("ref")).alias("reference_number"),
        F.when(ok, F.when(F.col("_has0"), r0["cpvs"]).when(F.col("_has1"), r1["cpvs"])
               .when(F.col("_has2"), r2["cpvs"])).alias("cpv_codes"),
        F.when(ok, field("est")).alias("estimated_value"),
        F.when(ok, field("place")).alias("place"),
        F.when(ok, field("duration")).alias("duration"),
        F.when(ok, field("nuts")).alias("nuts_code"),
    )
    return out.withColumn(name, details).drop("_v", "_doc", "_r0", "_r1", "_r2", "_f0", "_f1", "_f2",
                                              "_has0", "_has1", "_has2")


def normalize_fields(df: DataFrame) -> DataFrame:
    """Status, notice type, nature, department place and awardee of every notice."""
    return df.withColumns({
        "status": _status(F.col("nature")),
        "notice_type": _notice_type(F.col("nature")),
        "contract_nature": lookup(rules.BOAMP_NATURES, F.get("type_marche", 0)),
        "department_place": J.scalar_or_list("code_departement", ", "),
        "awardee": J.string_or_list("titulaire", " | "),
    })


def normalize(notices: DataFrame) -> DataFrame:
    """Contracts columns for the kept natures; awards re-keyed to their announcement."""
    kept = normalize_fields(keep_natures(notices.where(F.col("idweb").isNotNull() & (strip_ws("idweb") != ""))))
    published = F.col("dateparution").try_cast("date")
    is_award = F.col("nature") == "ATTRIBUTION"
    return with_notice_details(kept, "donnees", "_d").select(
        linked_source_id(F.col("nature"), F.col("annonce_lie"), F.col("idweb")).alias("source_id"),
        F.lit("0").alias("lot_number"),
        F.col("_d.reference_number").alias("reference_number"),
        F.col("url_avis").alias("source_url"),
        F.coalesce("status", F.lit("announced")).alias("status"),
        "contract_nature",
        F.coalesce(F.col("famille").isin(*rules.BOAMP_CONCESSION_FAMILIES), F.lit(False)).alias("is_concession"),
        F.get("type_marche", 0).alias("contract_type_original"),
        classify_procedure("procedure_libelle").alias("procedure_type"),
        "notice_type",
        F.col("objet").alias("contract_title"),
        F.col("_d.duration").alias("contract_duration"),
        F.col("nomacheteur").alias("contracting_authority"),
        F.coalesce(F.col("_d.place"), F.col("department_place")).alias("place_of_execution"),
        F.col("_d.nuts_code").alias("nuts_code"),
        F.col("_d.estimated_value").alias("estimated_value"),
        "awardee",
        published.cast("timestamp_ntz").alias("date_published"),
        published.cast("timestamp_ntz").alias("date_updated"),
        F.when(is_award, published).alias("date_awarded"),
        F.col("_d.cpv_codes").alias("cpv_codes"),
        # Latest publication wins; on a tie an award, then the greatest idweb.
        F.struct(F.coalesce(published, F.lit("0001-01-01").cast("date")).alias("d"),
                 is_award.alias("award"), F.col("idweb")).alias(ARRIVAL),
        "idweb", "dateparution", J.strings("titulaire").alias("awardees"),
    )


def to_contracts(notices: DataFrame) -> DataFrame:
    return conform(normalize(notices), SOURCE, "FR")
