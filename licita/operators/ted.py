"""Tender-journal (TED) notices: deduplicate, flatten, value, classify, convert.

The notices arrive once per search family that returned them.  Every step
below is a projection over one row per notice, except the deduplication,
which is a single shuffle on the publication number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.functions import jsonish as J
from licita.functions.text import MONEY, lookup, python_float, round_money
from licita.operators.common import evaluated_once, first_per_key

# ---------------------------------------------------------------------------
# Deduplication
# ---------------------------------------------------------------------------


def dedupe_notices(ted: DataFrame, with_families: bool = False) -> DataFrame:
    """One row per publication number that is not blank: the least arrival wins.

    With ``with_families`` the distinct search families of the number are
    attached, sorted (at most one per family, so the list is bounded).
    """
    kept = ted.where(F.trim(F.col("publication_number")) != "")
    first = first_per_key(kept, ["publication_number"], [F.col("arrival").asc()])
    if not with_families:
        return first
    fams = (kept.groupBy("publication_number")
            .agg(F.array_sort(F.collect_set("query_family")).alias("families")))
    return first.join(fams, "publication_number")


# ---------------------------------------------------------------------------
# Flattening and language picking
# ---------------------------------------------------------------------------

# Each JSON text a notice carries is parsed once into a column of its own; the
# later steps read those columns.  A parse written into every expression that
# needs it would be repeated per use (hundreds of times per row), because
# Catalyst keeps an expensive expression where it is written.
VALUE_FIELDS = {"_tv": "total_value", "_rv": "result_value_notice", "_lv": "estimated_value_lot",
                "_tvc": "total_value_cur", "_rvc": "result_value_cur_notice", "_lvc": "estimated_value_cur_lot"}
LANGUAGE_FIELDS = {"_buyer_m": "buyer_name", "_winner_m": "winner_name", "_title_m": "contract_title",
                   "_lot_m": "title_lot"}


def parse_value_fields(df: DataFrame) -> DataFrame:
    """Add the parsed amount and currency columns (once)."""
    if "_tv" in df.columns:
        return df
    return df.withColumns({k: J.variant(v) for k, v in VALUE_FIELDS.items()})


def parse_language_fields(df: DataFrame) -> DataFrame:
    """Add the parsed language-map columns (once)."""
    if "_buyer_m" in df.columns:
        return df
    return df.withColumns({k: J.language_map(v) for k, v in LANGUAGE_FIELDS.items()})


def _texts(preference: Sequence[str]) -> dict[str, Column]:
    title = J.pick_language_in(F.col("_title_m"), preference)
    return {
        "buyer": J.pick_language_in(F.col("_buyer_m"), preference),
        "awardees": J.pick_language_in(F.col("_winner_m"), preference),
        "title": F.when(title != "", title).otherwise(J.pick_language_in(F.col("_lot_m"), preference)),
    }



def pick_languages(df: DataFrame, preference: Sequence[str] = rules.LANGUAGE_PREFERENCE) -> DataFrame:
    """Display text of the four language-map fields."""
    parsed = parse_language_fields(df)
    return parsed.withColumns({
        "buyer": J.pick_language_in(F.col("_buyer_m"), preference),
        "winners": J.pick_language_in(F.col("_winner_m"), preference),
        "contract_title_text": J.pick_language_in(F.col("_title_m"), preference),
        "lot_title_text": J.pick_language_in(F.col("_lot_m"), preference),
    })


def flatten_notices(first: DataFrame, preference: Sequence[str] = rules.LANGUAGE_PREFERENCE) -> DataFrame:
    """Id, distinct CPVs in first-seen order, first buyer country or '', buyer, winners, title.

    Notices without any CPV are dropped.
    """
    texts = _texts(preference)
    return (parse_language_fields(first.where(F.size("classification_cpv") > 0))
            .select(
                F.col("publication_number").alias("notice_id"),
                "notice_type",
                F.array_distinct("classification_cpv").alias("cpvs"),
                F.coalesce(F.get("buyer_country", 0), F.lit("")).alias("country"),
                texts["buyer"].alias("buyer"),
                texts["awardees"].alias("awardees"),
                texts["title"].alias("title"),
            ))


# ---------------------------------------------------------------------------
# Value resolution
# ---------------------------------------------------------------------------


def _falsy(v: Column) -> Column:
    """JSON values that count as absent: null, 0, '' and []."""
    t = J.vtype(v)
    return (v.isNull() | (t == "VOID")
            | (J.is_number(v) & (F.try_variant_get(v, "$", "double") == 0))
            | (J.is_string(v) & (J.as_string(v) == ""))
            | (J.is_array(v) & (F.array_size(F.try_variant_get(v, "$", "array<variant>")) == 0)))


def _number(v: Column) -> Column:
    """A JSON number, or a string read as Python reads floats; other shapes null."""
    return (F.when(J.is_number(v), F.try_variant_get(v, "$", "double"))
            .when(J.is_string(v), python_float(J.as_string(v))))


def _scalar_amount(v: Column) -> Column:
    """The amount of a chosen candidate: a list's first element, else the value itself."""
    first = F.try_variant_get(v, "$[0]", "variant")
    return F.when(J.is_array(v), _number(first)).otherwise(_number(v))


def _lot_sum(v: Column) -> Column:
    """Sum of a list of lot values, skipping absent ones; any unparsable element voids it."""
    elems = F.filter(F.try_variant_get(v, "$", "array<variant>"), lambda e: ~_falsy(e))
    nums = F.transform(elems, _number)
    bad = F.exists(nums, lambda x: x.isNull())
    total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(J.is_array(v), F.when(~bad, total)).otherwise(_number(v))


def _currency(v: Column) -> Column:
    """A parsed currency given as a string or a list (first element); absent gives 'EUR'."""
    picked = (F.when(J.is_string(v), J.as_string(v))
              .when(J.is_array(v), F.try_variant_get(v, "$[0]", "string")))
    return F.when(picked.isNull() | (picked == ""), F.lit("EUR")).otherwise(picked)


def resolve_values(first: DataFrame) -> DataFrame:
    """Attach ``amount_raw`` (double), ``amount`` (decimal, half up) and ``currency``.

    Candidates in order: total value, result value, summed lot estimates, each
    with its own currency.  A candidate is skipped when absent, null, 0, '' or
    []; the first other one is chosen even when it is '0', negative or junk.
    ``amount`` is null unless the chosen value parses and is > 0.
    """
    parsed = parse_value_fields(first)
    tv, rv, lv = F.col("_tv"), F.col("_rv"), F.col("_lv")
    chosen = (F.when(~_falsy(tv), F.lit(1)).when(~_falsy(rv), F.lit(2)).when(~_falsy(lv), F.lit(3)))
    picked = parsed.withColumn("_pick", chosen)
    amount = (F.when(F.col("_pick") == 1, _scalar_amount(tv))
              .when(F.col("_pick") == 2, _scalar_amount(rv))
              .when(F.col("_pick") == 3, _lot_sum(lv)))
    currency = (F.when(F.col("_pick") == 1, _currency(F.col("_tvc")))
                .when(F.col("_pick") == 2, _currency(F.col("_rvc")))
                .when(F.col("_pick") == 3, _currency(F.col("_lvc"))))
    usable = F.when(F.col("_any_amount") > 0, F.col("_any_amount"))
    resolved = (picked.withColumns({"_any_amount": amount, "_any_currency": currency})
                .withColumn("amount_raw", usable)
                .withColumns({
                    "amount": round_money(F.col("amount_raw")),
                    "currency": F.when(F.col("amount_raw").isNotNull(), F.col("_any_currency")),
                })
                .drop("_pick", "_any_amount", "_any_currency"))
    return evaluated_once(resolved)


# ---------------------------------------------------------------------------
# False positives, sub-sectors, euros
# ---------------------------------------------------------------------------


def starts_with_any(c: Column, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return F.coalesce(cond, F.lit(False))


def is_false_positive(first_cpv: Column, prefixes: Sequence[str] = rules.FALSE_POSITIVE_PREFIXES) -> Column:
    return starts_with_any(first_cpv, prefixes)


def sector_map(sectors=rules.WATER_SECTORS) -> dict:
    """8-digit code -> sub-sector key; a code listed twice keeps its earlier rule."""
    out: dict[str, str] = {}
    for key, _label, codes in sectors:
        for code in codes:
            out.setdefault(code, key)
    return out


def classify_sector(cpvs: Column, sectors=rules.WATER_SECTORS,
                    prefixes: Sequence[str] = rules.FALSE_POSITIVE_PREFIXES) -> Column:
    """struct(primary_cpv, category) of the first CPV, in array order, that is in a
    sub-sector list (on its first 8 characters) and is not a false positive."""
    codes = sector_map(sectors)
    tagged = F.transform(cpvs, lambda c: F.struct(
        c.alias("primary_cpv"), lookup(codes, F.substring(c, 1, 8)).alias("category")))
    hits = F.filter(tagged, lambda x: x["category"].isNotNull()
                    & ~starts_with_any(x["primary_cpv"], prefixes))
    return F.get(hits, 0)


def sector_labels(sectors=rules.WATER_SECTORS) -> dict:
    return {key: label for key, label, _codes in sectors}


def eur_rate(currency: Column, rates: Mapping[str, float] = rules.EUR_RATES) -> Column:
    """Units per euro as an exact decimal; EUR is 1, unknown currencies null."""
    all_rates = {"EUR": 1.0, **rates}
    return lookup({k: str(v) for k, v in all_rates.items()}, currency).cast("decimal(18,6)")


def to_eur(amount: Column, currency: Column, rates: Mapping[str, float] = rules.EUR_RATES) -> Column:
    """Amount divided by the currency's rate, rounded half up to cents; unknown currency null."""
    return F.round(amount / eur_rate(currency, rates), 2).cast(MONEY)


# ---------------------------------------------------------------------------
# The assessed notice set behind the report and its audit
# ---------------------------------------------------------------------------

AUDIT_REASONS = ("no cpv or value", "false positive", "no category", "unknown currency", "loaded")


def assess_notices(ted: DataFrame, rates: Mapping[str, float] = rules.EUR_RATES,
                   sectors=rules.WATER_SECTORS, prefixes: Sequence[str] = rules.FALSE_POSITIVE_PREFIXES,
                   preference: Sequence[str] = rules.LANGUAGE_PREFERENCE) -> DataFrame:
    """Every distinct notice with its report fields and the first failing reason.

    One shuffle (the deduplication); everything after is projections, each
    computing a column once for the steps after it.
    """
    first = parse_language_fields(resolve_values(dedupe_notices(ted)))
    staged = (first.withColumn("_cpvs", F.array_distinct("classification_cpv"))
              .withColumns({
                  "_sector": classify_sector(F.col("_cpvs"), sectors, prefixes),
                  "_fp": F.coalesce(is_false_positive(F.get("_cpvs", 0), prefixes), F.lit(False)),
                  "_value_eur": to_eur(F.col("amount"), F.col("currency"), rates),
              }))
    reason = (F.when((F.size("_cpvs") == 0) | F.col("amount").isNull(), F.lit(AUDIT_REASONS[0]))
              .when(F.col("_fp"), F.lit(AUDIT_REASONS[1]))
              .when(F.col("_sector").isNull(), F.lit(AUDIT_REASONS[2]))
              .when(F.col("_value_eur").isNull(), F.lit(AUDIT_REASONS[3]))
              .otherwise(F.lit(AUDIT_REASONS[4])))
    texts = _texts(preference)
    return evaluated_once(staged.select(
        F.col("publication_number").alias("notice_id"),
        "arrival", "notice_type",
        F.coalesce(F.get("buyer_country", 0), F.lit("")).alias("country"),
        texts["buyer"].alias("buyer"),
        texts["awardees"].alias("awardees"),
        texts["title"].alias("title"),
        F.col("_sector.primary_cpv").alias("primary_cpv"),
        F.array_join(F.slice("_cpvs", 1, 5), ";").alias("all_cpvs"),
        F.col("_sector.category").alias("category"),
        lookup(sector_labels(sectors), F.col("_sector.category")).alias("category_label"),
        F.col("amount").alias("original_value"),
        F.col("currency").alias("original_currency"),
        F.col("_value_eur").alias("value_eur"),
        reason.alias("reason"),
    ))


REPORT_COLUMNS = ("notice_id", "country", "buyer", "awardees", "title", "primary_cpv", "all_cpvs",
                  "category", "category_label", "original_value", "original_currency", "value_eur")


def report_rows(assessed: DataFrame, keep_order_columns: bool = False) -> DataFrame:
    """The loaded notices with the twelve report columns (plus arrival and type if asked)."""
    extra = ("arrival", "notice_type") if keep_order_columns else ()
    return assessed.where(F.col("reason") == "loaded").select(*REPORT_COLUMNS, *extra)


def family_matches(ted: DataFrame, families=rules.SEARCH_FAMILIES) -> DataFrame:
    """(notice_id, family) for each search family any CPV of the notice matches."""
    def match(c: Column, pattern: str) -> Column:
        return c.startswith(pattern[:-1]) if pattern.endswith("%") else (c == pattern)

    def any_pattern(patterns):
        return lambda c: _any(match(c, p) for p in patterns)

    fam_cols = [F.when(F.exists("classification_cpv", any_pattern(patterns)), F.lit(name))
                for name, patterns in families]
    hits = F.array_compact(F.array(*fam_cols))
    return (ted.where(F.trim(F.col("publication_number")) != "")
            .select(F.col("publication_number").alias("notice_id"), F.explode(hits).alias("family"))
            .distinct())


def _any(conds) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out
