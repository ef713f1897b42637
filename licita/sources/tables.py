"""Landed tables with declared schemas.

Every input is read with an explicit schema: inference would turn ids such as
'007' into numbers and would differ between files.  Reading Parquet with a
schema still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_PARTY_ID = "array<struct<ID:string,schemeName:string>>"
_WINNER = "array<struct<Name:string,ID:string>>"

SCHEMAS = {
    "place_entries": (
        "entry_id string, updated string, links array<string>, folder_id string, folder_status string, "
        f"party struct<ContractingPartyTypeCode:string,PartyName:string,PartyIdentification:{_PARTY_ID}>, "
        "project struct<Name:string,TypeCode:string,EstimatedOverallContractAmount:string,"
        "TaxExclusiveAmount:string,ItemClassificationCode:array<string>,CountrySubentityCode:string,"
        "DurationMeasure:string,unitCode:string>, "
        "lots array<struct<ID:string,Name:string>>, "
        "results array<struct<ResultCode:string,ReceivedTenderQuantity:string,IssueDate:string,"
        f"WinningParty:{_WINNER},LotID:string,TaxExclusiveAmount:string,PayableAmount:string>>, "
        "archive string, member string, position int"
    ),
    "gencat_records": (
        "codi_expedient string, codi_organ string, numero_lot string, tipus_contracte string, "
        "fase_publicacio string, resultat string, procediment string, nom_ambit string, nom_organ string, "
        "codi_dir3 string, objecte_contracte string, denominacio string, durada_contracte string, "
        "lloc_execucio string, codi_nuts string, codi_cpv string, valor_estimat_contracte string, "
        "pressupost_base_licitacio string, denominacio_adjudicatari string, identificacio_adjudicatari string, "
        "import_adjudicacio_sense string, import_adjudicacio_amb_iva string, ofertes_rebudes string, "
        "data_publicacio_anunci string, data_publicacio_licitacio string, data_publicacio_adjudicacio string, "
        "data_publicacio_formalitzacio string, data_publicacio_contracte string, "
        "data_adjudicacio_contracte string, data_formalitzacio_contracte string, "
        "financament_europeu_cedilla string, financament_europeu string, es_agregada string, "
        "enllac_publicacio string, updated_at string, page int, position int"
    ),
    "boamp_notices": (
        "idweb string, dateparution string, nature string, famille string, type_marche array<string>, "
        "procedure_libelle string, objet string, nomacheteur string, titulaire string, "
        "code_departement string, annonce_lie array<string>, url_avis string, donnees string, fetch_chunk int"
    ),
    "decp_awards": (
        "uid string, id string, nature string, type string, procedure string, objet string, codeCPV string, "
        "montant double, dureeMois int, offresRecues int, dateNotification date, "
        "datePublicationDonnees date, acheteur_id bigint, acheteur_nom string, acheteur_categorie string, "
        "acheteur_commune_nom string, acheteur_departement_nom string, acheteur_region_nom string, "
        "titulaire_id bigint, titulaire_nom string, sourceFile string, donneesActuelles boolean"
    ),
    "base_contracts": (
        "idcontrato bigint, idprocedimento bigint, tipoContrato string, tipoprocedimento string, "
        "objectoContrato string, adjudicante string, adjudicatarios string, CPV string, concorrentes string, "
        "prazoExecucao int, LocalExecucao string, precoBaseProcedimento double, precoContratual double, "
        "dataPublicacao timestamp_ntz, dataDecisaoAdjudicacao timestamp_ntz, "
        "dataCelebracaoContrato timestamp_ntz, sheet_year int"
    ),
    "ted_notices": (
        "publication_number string, notice_type string, classification_cpv array<string>, "
        "buyer_country array<string>, total_value string, total_value_cur string, "
        "result_value_notice string, result_value_cur_notice string, estimated_value_lot string, "
        "estimated_value_cur_lot string, buyer_name string, winner_name string, contract_title string, "
        "title_lot string, landing_date date, query_family string, arrival bigint"
    ),
    "sispea_services": (
        "layout string, sheet_row int, dept string, sispea_id string, collectivite string, "
        "type_collectivite string, siren string, insee string, nb_communes string, entity_name string, "
        "nb_communes_entity string, pop string, mode_gestion string, statut_operateur string, "
        "nom_operateur string, date_debut string, date_fin string"
    ),
    "localities": (
        "id bigint, name string, country string, nuts_code string, municipality_code string, "
        "population int, latitude decimal(10,7), longitude decimal(10,7)"
    ),
    "firms": "id bigint, name string, notes string",
    "firm_groups": "id bigint, name string, description string, sector string",
    "group_members": "id bigint, company_id bigint, group_id bigint, percentage decimal(5,2), notes string",
    "cpv_labels": "code string, description string",
}

CONTRACT_FEEDS = ("place_entries", "gencat_records", "boamp_notices", "decp_awards", "base_contracts")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, root, n) for n in names)
