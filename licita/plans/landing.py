"""Jobs over landed feed files: archive listings, ATOM entries, JSON pages, sheets,
and the choice of monthly archives a date-bounded sync needs to read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from licita.sources import landing
from licita.sources.tables import SCHEMAS, read_table

# Column order and types of the two sheet layouts of the French water-service
# extract, by position after the header row.  The water (AEP) edition puts the
# service id before the department; the sewage (AC) edition the reverse.
SISPEA_FIELDS = ("dept", "sispea_id", "collectivite", "type_collectivite", "siren", "insee", "nb_communes",
                 "entity_name", "nb_communes_entity", "pop", "mode_gestion", "statut_operateur",
                 "nom_operateur", "date_debut", "date_fin")
SISPEA_POSITIONS = {
    "AEP": ("sispea_id", "dept", *SISPEA_FIELDS[2:]),
    "AC": SISPEA_FIELDS,
}

# The natural id of a record on each open-data feed's JSON pages.
PAGE_IDS = {
    "gencat_records": ("codi_expedient", "codi_organ", "numero_lot"),
    "boamp_notices": ("idweb",),
    "ted_notices": ("publication_number",),
}

ARCHIVE_MONTH = r"_(\d{6})_[^_]*$"


def _columns(ddl: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl).fields]


def archive_month(archive: Column) -> Column:
    """The yyyymm month of a monthly archive: the six digits before the part suffix."""
    return F.regexp_extract(archive, ARCHIVE_MONTH, 1)


# Reference statement (DuckDB dialect) of the job below with its default range.
LANDING_PERIODS_2024_03_15_TO_06_02_SQL = r"""
WITH months AS (
    SELECT archive, regexp_extract(archive, '_(\d{6})_[^_]*$', 1) AS month FROM place_entries
)
SELECT archive, month, count(*) AS entries
FROM months
WHERE month <> ''
  AND strptime(month || '01', '%Y%m%d')::DATE <= DATE '2024-06-02'
  AND last_day(strptime(month || '01', '%Y%m%d')::DATE) >= DATE '2024-03-15'
GROUP BY archive, month
"""

def select_landing_periods(spark: SparkSession, root: str, start: str = "2024-03-15",
                           end: str = "2024-06-02") -> DataFrame:
    """The monthly archives of the Spanish platform feed that cover [start, end], end inclusive.

    An archive covers its calendar month; one whose name carries no month is
    never selected.  Only the archive column is read from the scan.
    """
    entries = read_table(spark, root, "place_entries")
    month = archive_month(F.col("archive"))
    first_day = F.try_to_date(month, "yyyyMM")
    overlaps = (first_day <= F.lit(end).cast("date")) & (F.last_day(first_day) >= F.lit(start).cast("date"))
    return (entries.where(overlaps)
            .groupBy("archive").agg(F.count(F.lit(1)).alias("entries"))
            .select("archive", archive_month(F.col("archive")).alias("month"), "entries"))


def scan_place_archives(spark: SparkSession, archives: str) -> DataFrame:
    """The feed files inside the ZIP archives under ``archives``; an unreadable archive
    is one row with a null member and its reject reason."""
    return landing.list_archive_members(spark, archives)


def read_place_archives(spark: SparkSession, archives: str) -> tuple[DataFrame, DataFrame]:
    """Entries of every ATOM file inside the archives, and the rejected archives and files."""
    texts = landing.archive_member_texts(spark, archives, ".atom")
    parsed = landing.entries_from_texts(texts, SCHEMAS["place_entries"])
    # An entry is placed by the archive and file it was read from and its place in
    # that file, unless it carries its arrival coordinates itself.
    entries = (parsed
               .withColumn("archive", F.coalesce("archive", "source_archive"))
               .withColumn("member", F.coalesce("member", "source_member"))
               .withColumn("position", F.coalesce("position", "entry_in_file"))
               .drop("source_archive", "source_member", "entry_in_file"))
    rejects = texts.where(F.col("reject_reason").isNotNull()).select("archive", "member", "reject_reason")
    return entries, rejects


def scan_atom_entries(spark: SparkSession, atom_files: str) -> DataFrame:
    """One nested Spanish platform entry per ``<entry>`` of the ATOM files under
    ``atom_files``; a malformed file contributes nothing."""
    entries, _ = landing.read_atom_files(spark, atom_files, SCHEMAS["place_entries"])
    return entries


def scan_json_pages(spark: SparkSession, pages: str, feed: str) -> DataFrame:
    """Records of one feed's JSON pages (bare arrays or 'results'/'notices' objects)."""
    return landing.read_json_pages(spark, pages, SCHEMAS[feed])


def page_record_ids(records: DataFrame, feed: str) -> DataFrame:
    """Each page record's feed, page file, place in the page and natural id."""
    return records.select(F.lit(feed).alias("feed"), "page_file", "record_in_page",
                          F.concat_ws("/", *PAGE_IDS[feed]).alias("record_id"))


def scan_base_sheets(spark: SparkSession, sheets: Sequence[str]) -> DataFrame:
    """Portuguese yearly contract sheets, read by header name."""
    return landing.read_sheet_by_name(spark, sheets, dict(_columns(SCHEMAS["base_contracts"])))


def scan_base_workbooks(spark: SparkSession, workbooks: str) -> DataFrame:
    """Portuguese yearly contract workbooks (.xlsx), read by header name."""
    return landing.read_xlsx_by_name(spark, workbooks, dict(_columns(SCHEMAS["base_contracts"])))


def scan_sispea_sheet(spark: SparkSession, sheet: str, layout: str) -> DataFrame:
    """One layout of the French water-service extract, read by position after the header."""
    cols = [("sheet_row", "int"), *[(c, "string") for c in SISPEA_POSITIONS[layout]]]
    return landing.read_sheet_by_position(spark, sheet, cols).withColumn("layout", F.lit(layout))


def landing_periods(spark: SparkSession, start: str, end: str, unit: str = "month") -> DataFrame:
    """The periods a sync of [start, end] (both inclusive) has to fetch or read.

    ``month`` and ``year``: the calendar periods overlapping the range.
    ``week``: 7-day chunks counted from ``start``, the last one clipped to
    ``end``.  Rows: (period_start, period_end), both inclusive.  The rows are
    generated in the JVM with ``sequence``; their number is the range's length
    in periods, not the data's size.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    one = spark.range(1)
    if unit == "week":
        starts = F.sequence(s, e, F.expr("INTERVAL 7 DAYS"))
        return (one.select(F.explode(starts).alias("period_start"))
                .select("period_start", F.least(F.date_add("period_start", 6), e).alias("period_end")))
    if unit in ("month", "year"):
        first = F.trunc(s, unit)
        step = F.expr("INTERVAL 1 MONTH") if unit == "month" else F.expr("INTERVAL 1 YEAR")
        starts = F.sequence(first, F.trunc(e, unit), step)
        last = F.last_day if unit == "month" else (lambda c: F.date_add(F.add_months(c, 12), -1))
        return (one.select(F.explode(starts).alias("period_start"))
                .select("period_start", last(F.col("period_start")).alias("period_end")))
    raise ValueError(f"unknown period unit: {unit}")
