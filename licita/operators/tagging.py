"""Rule-based tags, water-concession selection and contract search."""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita import rules
from licita.operators.contracts import KEY
from licita.operators.merge import insert_if_absent

TAG_COLUMNS = (*KEY, "tag", "auto_tagged", "manually_set")


def _starts_any(c: Column, prefixes: Sequence[str]) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return out


def water_cpv(code: Column) -> Column:
    """A code that is included by the water CPV rules and not excluded (checked per code)."""
    included = _starts_any(code, rules.WATER_CPV_INCLUDE_PREFIXES) | code.isin(*rules.WATER_CPV_INCLUDE_CODES)
    excluded = _starts_any(code, rules.WATER_CPV_EXCLUDE_PREFIXES) | code.isin(*rules.WATER_CPV_EXCLUDE_CODES)
    return F.coalesce(included & ~excluded, F.lit(False))


def _auto_tag(df: DataFrame, tag: str) -> DataFrame:
    return df.select(*KEY, F.lit(tag).alias("tag"), F.lit(True).alias("auto_tagged"),
                     F.lit(False).alias("manually_set"))


def has_water_cpv() -> Column:
    return F.exists(F.coalesce("cpv_codes", F.array().cast("array<string>")), water_cpv)


def tag_by_cpv(contracts: DataFrame, tag: str = "water") -> DataFrame:
    """Automatic tag for contracts with at least one included, non-excluded CPV code."""
    return _auto_tag(contracts.where(has_water_cpv()), tag)


def _contains_ci(c: Column, words: Sequence[str]) -> Column:
    low = F.lower(c)
    out = F.lit(False)
    for w in words:
        out = out | low.contains(w.lower())
    return F.coalesce(out, F.lit(False))


def _contains_cs(c: Column, words: Sequence[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return F.coalesce(out, F.lit(False))


def names_water() -> Column:
    """Whether title or authority hold a water keyword; acronyms match in capitals only."""
    title, authority = F.col("contract_title"), F.col("contracting_authority")
    return (_contains_ci(title, rules.WATER_TITLE_WORDS) | _contains_cs(title, rules.WATER_TITLE_ACRONYMS)
            | _contains_ci(authority, rules.WATER_AUTHORITY_WORDS)
            | _contains_cs(authority, rules.WATER_AUTHORITY_ACRONYMS))


def tag_by_keyword(contracts: DataFrame, tag: str = "water") -> DataFrame:
    """Automatic tag from title and authority keywords."""
    return _auto_tag(contracts.where(names_water()), tag)


def tagged_water(contracts: DataFrame, tags: DataFrame | None = None, tag: str = "water") -> DataFrame:
    """The contracts that carry ``tag`` in a tag table, or without one those that the automatic
    water rules tag: by CPV on the Spanish platform, by keyword in the Catalan records.  The rules
    read the contract itself, so they need no join."""
    if tags is None:
        return contracts.where(F.when(F.col("source") == "ES_PLACE", has_water_cpv()).when(F.col("source") == "ES_GENCAT", names_water()))
    return contracts.join(tags.where(F.col("tag") == tag).select(*KEY), list(KEY), "left_semi")


def merge_tags(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Existing tags (manual ones included) stay untouched; new (key, tag) pairs are added once."""
    return insert_if_absent(existing.select(*TAG_COLUMNS), new.select(*TAG_COLUMNS), [*KEY, "tag"])


def water_title(title: Column) -> Column:
    """A lower-cased title naming a water service: an ordered word pair or one of the phrases."""
    low = F.lower(title)
    cond = F.lit(False)
    for first, then in rules.CONCESSION_TITLE_PAIRS:
        cond = cond | low.rlike(f"(?s){re.escape(first)}.*{re.escape(then)}")
    for phrase in rules.CONCESSION_TITLE_PHRASES:
        cond = cond | low.contains(phrase)
    return F.coalesce(cond, F.lit(False))


def water_concessions(contracts: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Service concessions, awarded or formalized, tagged water, whose title names a water service."""
    named = contracts.where(F.col("is_concession") & (F.col("contract_nature") == "services")
                            & F.col("status").isin("awarded", "formalized") & water_title(F.col("contract_title")))
    return tagged_water(named, tags)


def words(c: Column) -> Column:
    """Lower-cased text split on every character that is not a letter or digit."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def search(contracts: DataFrame, terms: Sequence[str], cpvs: Sequence[str]) -> DataFrame:
    """Contracts whose title or awardee holds every term as a whole word, or sharing a CPV code."""
    t = [x.lower() for x in terms]
    term_arr = F.array(*[F.lit(x) for x in t])

    def all_in(ws: Column) -> Column:
        return F.coalesce(F.forall(term_arr, lambda x: F.array_contains(ws, x)), F.lit(False))

    by_terms = (all_in(words(F.col("contract_title"))) | all_in(words(F.col("awardee")))) if t else F.lit(False)
    by_cpv = (F.coalesce(F.arrays_overlap(F.col("cpv_codes"), F.array(*[F.lit(c) for c in cpvs])), F.lit(False))
              if cpvs else F.lit(False))
    return (contracts.select(*KEY, by_terms.alias("by_terms"), by_cpv.alias("by_cpv"))
            .where(F.col("by_terms") | F.col("by_cpv")))
