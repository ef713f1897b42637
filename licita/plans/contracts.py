"""Contract feeds: normalise, reject, merge into the one contracts table.

``feed_rows`` gives a feed's normalised rows (one per tender lot, repeats
kept, arrival order attached).  ``contracts_of`` reduces them to one row per
key, the latest arrival winning.  The ``sync_*`` jobs merge a feed into a
warehouse and write a new version of that source's partition only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita import rules
from licita.operators import base, boamp, decp, gencat, place
from licita.operators.contracts import CONTRACT_COLUMNS, KEY, contract_columns, missing_key_reason
from licita.operators.merge import upsert
from licita.plans.workspace import scratch
from licita.sources.tables import read_table
from licita.sources.warehouse import Warehouse, bucket_of

# The clock used when a job is not given one, so that results repeat.
DEFAULT_CLOCK = datetime(2026, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class Feed:
    """A contract feed: its required ids, the date that a record was last changed, and which
    records belong in the contracts table at all."""

    table: str
    source: str
    required: tuple[str, ...]
    to_contracts: Callable[[DataFrame], DataFrame]
    changed: str
    in_scope: str = "true"


FEEDS = {
    "place_entries": Feed("place_entries", place.SOURCE, place.REQUIRED, place.to_contracts, "updated"),
    "gencat_records": Feed("gencat_records", gencat.SOURCE, gencat.REQUIRED, gencat.to_contracts, "updated_at"),
    "boamp_notices": Feed("boamp_notices", boamp.SOURCE, boamp.REQUIRED, boamp.to_contracts, "dateparution",
                          f"nature IN {rules.BOAMP_KEPT_NATURES}"),
    "decp_awards": Feed("decp_awards", decp.SOURCE, decp.REQUIRED, decp.to_contracts, "dateNotification", "donneesActuelles"),
    "base_contracts": Feed("base_contracts", base.SOURCE, base.REQUIRED, base.to_contracts, "dataPublicacao",
                           "dataPublicacao IS NOT NULL"),
}
FEED_BY_SOURCE = {f.source: f for f in FEEDS.values()}


def feed_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Normalised rows of one feed, repeats kept, with the arrival order column."""
    return FEEDS[table].to_contracts(read_table(spark, root, table))


def contracts_of(rows: DataFrame, synced_at: datetime = DEFAULT_CLOCK) -> DataFrame:
    """One row per key, the latest arrival winning, stamped with the sync time."""
    return contract_columns(upsert(empty_contracts(rows.sparkSession), rows, synced_at))


def empty_contracts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in CONTRACT_COLUMNS.items()))


def feed_contracts(spark: SparkSession, root: str, table: str, synced_at: datetime = DEFAULT_CLOCK) -> DataFrame:
    return contracts_of(feed_rows(spark, root, table), synced_at)


def unified_contracts(spark: SparkSession, root: str, synced_at: datetime = DEFAULT_CLOCK) -> DataFrame:
    """All five feeds in one table; ``source`` is in the key, so nothing is deduplicated across feeds."""
    out = None
    for table in FEEDS:
        df = feed_contracts(spark, root, table, synced_at)
        out = df if out is None else out.unionByName(df)
    return out


def missing_id(table: str) -> Column:
    """Why a feed's record is rejected; null for one with all required ids."""
    return missing_key_reason([(c, F.col(c)) for c in FEEDS[table].required])


def rejects_of(raw: DataFrame, table: str) -> DataFrame:
    """Records of a feed lacking a required id, each with its reason and the record as JSON."""
    reason = missing_id(table)
    return (raw.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())
            .select(F.lit(table).alias("feed"), "reject_reason",
                    F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("record")))


# ---------------------------------------------------------------------------
# Syncing into a warehouse
# ---------------------------------------------------------------------------


OUTCOMES = ("loaded", "skipped", "rejected")


def count_outcomes(raw: DataFrame, feed: str, outcome: Column) -> DataFrame:
    """One row per outcome, also for those that no record has: ``feed``, ``outcome``, ``records``."""
    counts = raw.select(outcome.alias("o")).agg(*[F.count_if(F.col("o") == o).alias(o) for o in OUTCOMES])
    listed = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("records")) for o in OUTCOMES])
    return counts.select(F.lit(feed).alias("feed"), F.inline(listed))


def outcome_of(table: str, within: Column | None = None) -> Column:
    """What a sync does with a record: skip it as out of scope (or not ``within`` the wanted
    part), reject it for a missing id, or load it."""
    wanted = F.coalesce(F.expr(FEEDS[table].in_scope), F.lit(False))
    if within is not None:
        wanted = wanted & within
    return F.when(~wanted, "skipped").when(missing_id(table).isNotNull(), "rejected").otherwise("loaded")


def sync_feed(spark: SparkSession, root: str, table: str, warehouse: Warehouse,
              synced_at: datetime = DEFAULT_CLOCK) -> DataFrame:
    """Merge one landed feed into the warehouse's contracts and return that source's new rows."""
    return sync_records(read_table(spark, root, table), table, warehouse, synced_at)


def sync_records(raw: DataFrame, table: str, warehouse: Warehouse, synced_at: datetime = DEFAULT_CLOCK,
                 within: Column | None = None) -> DataFrame:
    """Merge a feed's records, or those ``within`` a part of them, into the warehouse's contracts.

    Rejected records are kept with their reason, once however often they are synced; how many
    were loaded, skipped and rejected is kept in ``sync_outcomes``.  The source code is
    registered if absent, and only the feed's own source partition gets a new version.
    """
    feed = FEEDS[table]
    wanted = raw if within is None else raw.where(within)
    warehouse.write_part("sync_outcomes", table, count_outcomes(raw, table, outcome_of(table, within)))
    warehouse.add_missing("rejects", table, rejects_of(wanted, table))
    return merge_batch(warehouse, feed.source, feed.to_contracts(wanted.where(missing_id(table).isNull())), synced_at)


def change_date(table: str) -> Column:
    """The day on which a record was last changed, as written: time and offset do not move it."""
    return F.substring(F.col(FEEDS[table].changed).cast("string"), 1, 10).try_cast("date")


def changed_within(table: str, start: str, end: str) -> Column:
    """Whether a record's change date, as written, lies from ``start`` to ``end``, both included.

    Spanish platform entries without a date always belong to the window, records of the
    other feeds never do.
    """
    return F.coalesce(change_date(table).between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.lit(table == "place_entries"))


def backfill_window(spark: SparkSession, root: str, warehouse: Warehouse, start: str, end: str,
                    synced_at: datetime = DEFAULT_CLOCK) -> DataFrame:
    """Sync the records of all five feeds that changed within a range of dates.

    Contracts without a record in the window stay as they are.  The feeds write different
    partitions, so their loads are submitted side by side.
    """
    for feed in FEEDS.values():
        warehouse.register_source(feed.source)
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        list(pool.map(lambda table: sync_records(read_table(spark, root, table), table, warehouse, synced_at,
                                                 changed_within(table, start, end)), FEEDS))
    return warehouse.read("contracts")


def backfill_contract_window(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Contracts from the records of one date range, loaded into a new warehouse."""
    return backfill_window(spark, root, Warehouse(spark, scratch(spark, "backfill")), start, end).select(*KEY, "status")


def merge_batch(warehouse: Warehouse, source: str, rows: DataFrame,
                synced_at: datetime = DEFAULT_CLOCK) -> DataFrame:
    """Upsert normalised rows of one source into the warehouse and return the source's new rows.

    Only the buckets that the rows fall in are read and written again.  The source code is
    registered if absent.
    """
    touched: list[int] = []
    if known := warehouse.newest_buckets(source):
        rows = rows.persist()
        touched = [r[0] for r in rows.select(bucket_of()).distinct().collect()]
    merged = upsert(warehouse.read_buckets(source, touched), rows, synced_at)
    warehouse.register_source(source)
    written = warehouse.write_source(merged, source)
    if known:
        rows.unpersist()
    return written


def _sync_query(spark: SparkSession, root: str, table: str, columns: list[str]) -> DataFrame:
    wh = Warehouse(spark, scratch(spark, f"sync-{table}"))
    return sync_feed(spark, root, table, wh).select(*columns)


def sync_place_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _sync_query(spark, root, "place_entries",
                       [*KEY, "status", "award_value", "date_updated", "cpv_codes"])


def sync_gencat_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _sync_query(spark, root, "gencat_records",
                       [*KEY, "status", "award_value", "num_offers", "eu_funded", "cpv_codes"])


def sync_boamp_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _sync_query(spark, root, "boamp_notices",
                       [*KEY, "status", "contract_nature", "is_concession", "date_published", "awardee"])


def sync_decp_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _sync_query(spark, root, "decp_awards",
                       [*KEY, "status", "award_value", "estimated_value", "contract_duration", "num_offers",
                        "date_awarded", "is_concession", "awardee", "cpv_codes", "place_of_execution"])


def sync_base_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _sync_query(spark, root, "base_contracts",
                       [*KEY, "status", "contract_nature", "contract_type_original", "award_value",
                        "num_offers", "cpv_codes", "contract_duration"])


def unify_contract_sources(spark: SparkSession, root: str) -> DataFrame:
    """Load all five feeds into one warehouse and report its size per source.

    Each feed writes only its own source partition of ``contracts`` and its own
    partition of ``rejects``, so once the source codes are registered the five
    loads are independent and are submitted from parallel driver threads; Spark
    schedules their jobs side by side.
    """
    wh = Warehouse(spark, scratch(spark, "unify"))
    for feed in FEEDS.values():
        wh.register_source(feed.source)
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        list(pool.map(lambda table: sync_feed(spark, root, table, wh), FEEDS))
    return source_summary(wh.read("contracts"), wh.read("rejects"))


def source_summary(contracts: DataFrame, rejects: DataFrame) -> DataFrame:
    """Keys, awarded keys, award total and rejected input rows per source."""
    per = contracts.groupBy("source").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(F.col("status").isin("awarded", "formalized"), 1)).alias("awarded"),
        F.sum("award_value").cast("decimal(38,2)").alias("award_total"))
    feed_source = F.create_map(*[x for t, f in FEEDS.items() for x in (F.lit(t), F.lit(f.source))])
    rej = (rejects.groupBy("feed").agg(F.count(F.lit(1)).alias("rejected"))
           .select(F.element_at(feed_source, F.col("feed")).alias("source"), "rejected"))
    return (per.join(rej, "source", "left")
            .select("source", "contracts", "awarded", "award_total",
                    F.coalesce("rejected", F.lit(0).cast("bigint")).alias("rejected")))


def reject_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Kept and rejected row counts per feed and reason."""
    out = None
    for table, feed in FEEDS.items():
        raw = read_table(spark, root, table)
        reason = F.coalesce(missing_key_reason([(c, F.col(c)) for c in feed.required]), F.lit("kept"))
        counts = raw.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(table).alias("feed"), "reason", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


# ---------------------------------------------------------------------------
# Column jobs of single feeds
# ---------------------------------------------------------------------------


def clean_gencat_values(spark: SparkSession, root: str) -> DataFrame:
    return gencat.clean_values(read_table(spark, root, "gencat_records"))


def harmonize_gencat_codes(spark: SparkSession, root: str) -> DataFrame:
    return gencat.harmonize(read_table(spark, root, "gencat_records"))


def derive_gencat_status(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "gencat_records")
    return raw.select("page", "position", "resultat", "fase_publicacio",
                      gencat.derive_status(F.col("resultat"), F.col("fase_publicacio")).alias("status"))


def gencat_lifecycle_dates(spark: SparkSession, root: str) -> DataFrame:
    return (gencat.lifecycle_dates(read_table(spark, root, "gencat_records"))
            .select("page", "position", "date_published", "date_updated"))


def gencat_contract_term(spark: SparkSession, root: str) -> DataFrame:
    return (gencat.contract_term(read_table(spark, root, "gencat_records"))
            .select("page", "position", "start_date", "months", "end_date"))


def normalize_gencat(spark: SparkSession, root: str) -> DataFrame:
    return gencat.normalize(read_table(spark, root, "gencat_records")).select(
        "page", "position", "source_id", "lot_number", "source_url", "contract_title", "lot_title",
        "contracting_authority", "date_published", "date_awarded")


def normalize_place_folders(spark: SparkSession, root: str) -> DataFrame:
    return place.folder_fields(read_table(spark, root, "place_entries")).select(
        "entry_id", "archive", "member", "position", "authority_id", "authority_dir3", "source_url",
        "contract_nature", "is_concession", "estimated_value", "base_budget", "contract_duration")


def explode_place_lots(spark: SparkSession, root: str) -> DataFrame:
    entries = read_table(spark, root, "place_entries").where(F.col("folder_id").isNotNull())
    return place.lot_rows(entries).select(
        "archive", "member", "position", "result_index",
        "lot_number", "lot_title", "result_code", "awardee", "awardee_id", "num_offers", "award_value",
        "award_value_with_tax")


def classify_boamp_procedure(spark: SparkSession, root: str) -> DataFrame:
    notices = read_table(spark, root, "boamp_notices").select("idweb", "procedure_libelle").distinct()
    return notices.select("idweb", "procedure_libelle",
                          boamp.classify_procedure("procedure_libelle").alias("procedure_type"))


def boamp_kept_natures(spark: SparkSession, root: str) -> DataFrame:
    return boamp.keep_natures(read_table(spark, root, "boamp_notices")).select("idweb", "nature")


def link_boamp_awards(spark: SparkSession, root: str) -> DataFrame:
    notices = read_table(spark, root, "boamp_notices").select("idweb", "nature", "annonce_lie") \
        .dropDuplicates(["idweb"])
    return notices.select("idweb", "nature",
                          boamp.linked_source_id(F.col("nature"), F.col("annonce_lie"), F.col("idweb"))
                          .alias("source_id"))


def normalize_boamp(spark: SparkSession, root: str) -> DataFrame:
    return boamp.normalize_fields(read_table(spark, root, "boamp_notices")).select(
        "idweb", "status", "notice_type", "contract_nature", "department_place", "awardee")


def extract_boamp_details(spark: SparkSession, root: str) -> DataFrame:
    notices = read_table(spark, root, "boamp_notices").select("idweb", "donnees").dropDuplicates(["idweb"])
    return boamp.with_notice_details(notices, "donnees", "d").select(
        "idweb", "d.reference_number", "d.cpv_codes", "d.estimated_value", "d.place", "d.duration",
        "d.nuts_code")


# Reference statements (DuckDB dialect, the landed tables as views under their
# own names) that state what some of the jobs below return; the tests compare
# each job with its statement.
CURRENT_DECP_VERSIONS_SQL = r"""
SELECT uid, datePublicationDonnees, montant
FROM decp_awards
WHERE donneesActuelles
"""

DECP_AWARDS_NOTIFIED_IN_2024_SQL = r"""
SELECT uid, dateNotification
FROM decp_awards
WHERE dateNotification >= DATE '2024-01-01' AND dateNotification <= DATE '2024-12-31'
"""

BOAMP_KEPT_NATURES_SQL = r"""
SELECT idweb, nature
FROM boamp_notices
WHERE nature IN ('APPEL_OFFRE', 'ATTRIBUTION', 'ANNULATION', 'PRE-INFORMATION')
"""

REJECT_COUNTS_SQL = r"""
WITH checked AS (
    SELECT 'place_entries' AS feed,
           CASE WHEN coalesce(regexp_replace(folder_id, '^\s+|\s+$', '', 'g'), '') = '' THEN 'missing folder_id'
                ELSE 'kept' END AS reason
    FROM place_entries
    UNION ALL
    SELECT 'gencat_records',
           CASE WHEN coalesce(regexp_replace(codi_expedient, '^\s+|\s+$', '', 'g'), '') = '' THEN 'missing codi_expedient'
                WHEN coalesce(regexp_replace(codi_organ, '^\s+|\s+$', '', 'g'), '') = '' THEN 'missing codi_organ'
                ELSE 'kept' END
    FROM gencat_records
    UNION ALL
    SELECT 'boamp_notices',
           CASE WHEN coalesce(regexp_replace(idweb, '^\s+|\s+$', '', 'g'), '') = '' THEN 'missing idweb' ELSE 'kept' END
    FROM boamp_notices
    UNION ALL
    SELECT 'decp_awards',
           CASE WHEN coalesce(regexp_replace(uid, '^\s+|\s+$', '', 'g'), '') = '' THEN 'missing uid' ELSE 'kept' END
    FROM decp_awards
    UNION ALL
    SELECT 'base_contracts', CASE WHEN idcontrato IS NULL THEN 'missing idcontrato' ELSE 'kept' END
    FROM base_contracts
)
SELECT feed, reason, count(*) AS rows FROM checked GROUP BY feed, reason
"""

BOAMP_PROCEDURE_TYPES_SQL = r"""
SELECT DISTINCT idweb, procedure_libelle,
       CASE WHEN strpos(lower(procedure_libelle), 'ouvert') > 0 THEN 'open'
            WHEN strpos(lower(procedure_libelle), 'restreint') > 0 THEN 'restricted'
            WHEN strpos(lower(procedure_libelle), 'négocié') > 0 OR strpos(lower(procedure_libelle), 'negocie') > 0
                THEN 'neg-w-call'
            WHEN strpos(lower(procedure_libelle), 'dialogue') > 0 THEN 'comp-dial'
            WHEN strpos(lower(procedure_libelle), 'adapté') > 0 OR strpos(lower(procedure_libelle), 'adapte') > 0
                THEN 'open'
       END AS procedure_type
FROM boamp_notices
"""

BASE_BIDDER_COUNTS_SQL = r"""
SELECT idcontrato, sheet_year,
       CAST(NULLIF(len(list_filter(string_split(regexp_replace(concorrentes, '\r\n?', chr(10), 'g'), chr(10)),
                                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')), 0) AS INTEGER) AS num_offers
FROM base_contracts
"""

BASE_CPV_LISTS_SQL = r"""
SELECT idcontrato, sheet_year,
       coalesce(list_filter(list_transform(string_split(regexp_replace(CPV, '\r\n?', chr(10), 'g'), chr(10)),
                                           lambda x: regexp_extract(x, '^\s*(\S+)', 1)),
                            lambda t: regexp_matches(t, '^[0-9]')), []) AS cpv_codes
FROM base_contracts
"""

BASE_PARTY_LISTS_SQL = r"""
WITH lines AS (
    SELECT idcontrato, sheet_year, i, line
    FROM base_contracts,
         unnest(string_split(regexp_replace(adjudicatarios, '\r\n?', chr(10), 'g'), chr(10))) WITH ORDINALITY AS t(line, i)
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), parts AS (
    SELECT idcontrato, sheet_year, i,
           CASE WHEN strpos(line, ' - ') > 0
                THEN regexp_replace(substr(line, 1, strpos(line, ' - ') - 1), '^\s+|\s+$', '', 'g') END AS party_id,
           regexp_replace(CASE WHEN strpos(line, ' - ') > 0 THEN substr(line, strpos(line, ' - ') + 3) ELSE line END,
                          '^\s+|\s+$', '', 'g') AS party_name
    FROM lines
), joined AS (
    SELECT idcontrato, sheet_year,
           string_agg(party_name, ' | ' ORDER BY i) AS awardee,
           string_agg(CASE WHEN party_id NOT IN ('', '-') THEN party_id END, ' | ' ORDER BY i) AS awardee_id
    FROM parts GROUP BY idcontrato, sheet_year
)
SELECT b.idcontrato, b.sheet_year, j.awardee, j.awardee_id
FROM base_contracts b LEFT JOIN joined j USING (idcontrato, sheet_year)
"""

def current_decp_versions(spark: SparkSession, root: str) -> DataFrame:
    return decp.current_versions(read_table(spark, root, "decp_awards")).select(
        "uid", "datePublicationDonnees", "montant")


def window_decp_awards(spark: SparkSession, root: str, start: str | None = "2024-01-01",
                       end: str | None = "2024-12-31") -> DataFrame:
    return decp.window_by_notification(read_table(spark, root, "decp_awards"), start, end) \
        .select("uid", "dateNotification")


def normalize_decp(spark: SparkSession, root: str) -> DataFrame:
    rows = decp.normalize(read_table(spark, root, "decp_awards"))
    return rows.select(F.col("source_id").alias("uid"),
                       F.col("date_published").cast("date").alias("datePublicationDonnees"),
                       "procedure_type", "authority_type", "contract_nature",
                       F.col("award_value").alias("value"))


def split_base_parties(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "base_contracts")
    p = base.split_parties("adjudicatarios")
    return raw.select("idcontrato", "sheet_year", p["names"].alias("awardee"), p["ids"].alias("awardee_id"))


def extract_base_cpvs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "base_contracts").select(
        "idcontrato", "sheet_year", base.cpv_codes("CPV").alias("cpv_codes"))


def count_base_bidders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "base_contracts").select(
        "idcontrato", "sheet_year", base.count_bidders("concorrentes").alias("num_offers"))


def normalize_base(spark: SparkSession, root: str) -> DataFrame:
    rows = base.normalize(read_table(spark, root, "base_contracts"), dated_only=False)
    return rows.select("idcontrato", "sheet_year", "procedure_type", "authority_id", "contracting_authority",
                       "awardee", "awardee_id")


def contracts_table(spark: SparkSession, root: str) -> DataFrame:
    """The unified contracts table's columns, as a DataFrame (no write)."""
    return contract_columns(unified_contracts(spark, root))
