"""Rule data: crosswalks, code lists, keyword lists and rates.

Pure data, no logic.  Every job takes these as default arguments, so a caller
can pass replacements (for instance newer exchange rates) without code
changes.  Spelling is exact, including accents and typos found in the feeds.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Shared code lists
# ---------------------------------------------------------------------------

# Source codes written into contracts.source, with labels.
SOURCES = {
    "ES_PLACE": "Plataforma de Contratación del Sector Público",
    "ES_GENCAT": "Contractació pública de Catalunya",
    "FR_BOAMP": "Bulletin officiel des annonces des marchés publics",
    "FR_DECP": "Données essentielles de la commande publique",
    "PT_BASE": "Portal BASE",
    "TED": "Tenders Electronic Daily",
}
CONTRACT_SOURCES = ("ES_PLACE", "ES_GENCAT", "FR_BOAMP", "FR_DECP", "PT_BASE")

# Contract natures.
CONTRACT_NATURES = {"works": "Works", "services": "Services", "supplies": "Supplies"}

# Lifecycle status codes.
STATUSES = {
    "announced": "Announced",
    "evaluation": "Under evaluation",
    "awarded": "Awarded",
    "formalized": "Formalized",
    "cancelled": "Cancelled",
    "archived": "Archived",
    "modified": "Modified",
    "prior-notice": "Prior information notice",
    "deserted": "Deserted",
}

# Procedure types.
PROCEDURE_TYPES = {
    "open": "Open",
    "restricted": "Restricted",
    "neg-w-call": "Negotiated with prior publication of a call for competition",
    "neg-wo-call": "Negotiated without prior call for competition",
    "comp-dial": "Competitive dialogue",
    "innovation": "Innovation partnership",
    "comp-tend": "Competitive tendering",
    "oth-single": "Other single stage procedure",
    "oth-mult": "Other multiple stage procedure",
    "minor": "Minor contract",
    "internal": "Internal procedure",
    "design-contest": "Design contest",
    "dynamic-acq": "Dynamic acquisition system",
}

# Contracting authority types.
AUTHORITY_TYPES = {
    "cga": "Central government authority",
    "ra": "Regional authority",
    "la": "Local authority",
    "body-pl": "Body governed by public law",
    "body-pl-cga": "Body governed by public law, controlled by a central government authority",
    "body-pl-la": "Body governed by public law, controlled by a local authority",
    "body-pl-ra": "Body governed by public law, controlled by a regional authority",
    "pub-undert": "Public undertaking",
    "pub-undert-cga": "Public undertaking, controlled by a central government authority",
    "pub-undert-la": "Public undertaking, controlled by a local authority",
    "pub-undert-ra": "Public undertaking, controlled by a regional authority",
    "org-sub": "Organisation awarding a contract subsidised by a contracting authority",
    "eu-ins-bod-ag": "EU institution, body or agency",
    "int-org": "International organisation",
    "def-cont": "Defence contractor",
    "spec-rights-entity": "Entity with special or exclusive rights",
    "university": "University",
    "other": "Other",
}

# Notice types.
NOTICE_TYPES = {
    "cn-standard": "Contract or concession notice — standard regime",
    "cn-social": "Contract notice — light regime",
    "cn-desg": "Design contest notice",
    "can-standard": "Contract or concession award notice — standard regime",
    "can-social": "Contract or concession award notice — light regime",
    "can-modif": "Contract modification notice",
    "can-desg": "Design contest result notice",
    "can-tran": "Contract award notice for public passenger transport services",
    "pin-only": "Prior information notice used only for information",
    "pin-cfc-standard": "Prior information notice used as call for competition — standard regime",
    "pin-cfc-social": "Prior information notice used as call for competition — light regime",
    "pin-buyer": "Notice of publication of a prior information notice on a buyer profile",
    "pin-rtl": "Prior information notice used to shorten time limits",
    "pin-tran": "Prior information notice for public passenger transport services",
    "compl": "Contract completion notice",
    "veat": "Voluntary ex-ante transparency notice",
    "subco": "Subcontracting notice",
    "pmc": "Pre-market consultation notice",
    "qu-sy": "Notice on the existence of a qualification system",
    "aggregated": "Aggregated minor contracts publication",
}

# Countries (ISO 3166-1 alpha-2) seeded for contracts.country.
COUNTRIES = {
    "ES": "Spain", "FR": "France", "PT": "Portugal", "IT": "Italy", "DE": "Germany",
    "BE": "Belgium", "NL": "Netherlands", "LU": "Luxembourg", "AT": "Austria", "IE": "Ireland",
    "PL": "Poland", "CZ": "Czechia", "SK": "Slovakia", "SI": "Slovenia", "HR": "Croatia",
    "RO": "Romania", "BG": "Bulgaria", "GR": "Greece", "CY": "Cyprus", "MT": "Malta",
    "SE": "Sweden", "DK": "Denmark", "FI": "Finland", "EE": "Estonia", "LV": "Latvia",
    "LT": "Lithuania",
}

# Currencies seeded for the *_currency columns.
CURRENCIES = {
    "EUR": "Euro", "GBP": "Pound sterling", "PLN": "Polish zloty", "CZK": "Czech koruna",
    "SEK": "Swedish krona", "DKK": "Danish krone", "RON": "Romanian leu", "BGN": "Bulgarian lev",
    "HRK": "Croatian kuna", "NOK": "Norwegian krone", "CHF": "Swiss franc", "HUF": "Hungarian forint",
}

# Tag codes.
TAGS = {
    "water": ("Water & Wastewater", "Water supply, wastewater treatment, drainage, irrigation"),
    "water-supply": ("Water Supply", "Drinking water production and distribution"),
    "wastewater": ("Wastewater", "Wastewater collection and treatment"),
    "desalination": ("Desalination", "Seawater and brackish water desalination"),
}

# Asset types of the registry.
ASSET_TYPES = {
    "water_network": "Water supply network",
    "sewer_network": "Sewer network",
    "wwtp": "Wastewater treatment plant",
    "wtp": "Water treatment plant",
    "desalination_plant": "Desalination plant",
}

# ---------------------------------------------------------------------------
# Spanish platform (PLACE) crosswalks
# ---------------------------------------------------------------------------

# ProcurementProject TypeCode -> (nature, is_concession, original type name).
PLACE_TYPE_CODES = {
    "1": ("supplies", False, "Suministros"),
    "2": ("services", False, "Servicios"),
    "3": ("works", False, "Obras"),
    "7": ("services", True, "Gestión de Servicios Públicos"),
    "8": ("services", True, "Concesión de Servicios"),
    "21": ("works", True, "Concesión de Obras Públicas"),
    "22": ("works", True, "Concesión de Obras"),
    "31": ("services", False, "Administrativo especial"),
    "40": ("services", False, "Colaboración entre el sector público y sector privado"),
    "50": ("services", False, "Privado"),
    "99": (None, False, "Patrimonial"),
}

# Folder status code -> status.
PLACE_FOLDER_STATUS = {
    "PUB": "announced",
    "EV": "evaluation",
    "ADJ": "awarded",
    "RES": "formalized",
    "ANUL": "cancelled",
    "PRE": "prior-notice",
}

# Tender result code -> status; overrides the folder status.
PLACE_RESULT_STATUS = {
    "1": "announced",
    "2": "evaluation",
    "3": "awarded",
    "4": "deserted",
    "5": "cancelled",
    "6": "cancelled",
    "7": "cancelled",
    "8": "formalized",
    "9": "formalized",
}

# ContractingPartyTypeCode -> authority type.
PLACE_AUTHORITY_TYPES = {
    "1": "cga",
    "2": "ra",
    "3": "la",
    "4": "body-pl",
    "5": "body-pl-cga",
    "6": "pub-undert-cga",
    "7": "body-pl-ra",
    "8": "pub-undert-ra",
    "9": "body-pl-la",
    "10": "pub-undert-la",
    "11": "other",
    "12": "university",
}

# ---------------------------------------------------------------------------
# Catalan open data (GENCAT) crosswalks
# ---------------------------------------------------------------------------

# tipus_contracte -> nature.
GENCAT_NATURES = {
    "Subministraments": "supplies",
    "Obres": "works",
    "Concessió d'obres": "works",
    "Serveis": "services",
    "Concessió de serveis": "services",
    "Concessió de serveis especials (annex IV)": "services",
    "Contracte de serveis especials (annex IV)": "services",
    "Administratiu especial": "services",
    "Privat d'Administració Pública": "services",
    "Altra legislació sectorial": "services",
}

# tipus_contracte labels that mark a concession.
GENCAT_CONCESSIONS = (
    "Concessió d'obres",
    "Concessió de serveis",
    "Concessió de serveis especials (annex IV)",
)

# procediment -> procedure type.
GENCAT_PROCEDURES = {
    "Obert": "open",
    "Obert simplificat": "open",
    "Obert Simplificat": "open",
    "Obert simplificat abreujat": "open",
    "Restringit": "restricted",
    "Negociat sense publicitat": "neg-wo-call",
    "Negociat amb publicitat": "neg-w-call",
    "Licitació amb negociació": "neg-w-call",
    "Diàleg competitiu": "comp-dial",
    "Associació per a la innovació": "innovation",
    "Contracte menor": "minor",
    "Concurs de projectes": "design-contest",
    "Adjudicacions directes no menors": "internal",
    "Altres procediments segons instruccions internes": "internal",
    "Tramitació amb mesures de gestió eficient": "oth-single",
    "Tramitacio amb mesures de gestió eficient": "oth-single",
    "Específic de Sistema Dinàmic d'adquisició": "dynamic-acq",
}

# nom_ambit -> authority type.
GENCAT_AUTHORITY_TYPES = {
    "Departaments i sector públic de la Generalitat de Catalunya": "ra",
    "Entitats de l'administració local": "la",
    "Universitats": "university",
    "Organismes independents i/o estatutaris": "body-pl-ra",
    "Altres ens": "other",
}

# fase_publicacio -> notice type.
GENCAT_NOTICE_TYPES = {
    "Publicació agregada de contractes": "aggregated",
    "Anunci de licitació": "cn-standard",
    "Adjudicació": "can-standard",
    "Formalització": "can-standard",
    "Anunci previ": "pin-only",
    "Alerta futura": "pin-only",
    "Consulta preliminar del mercat": "pmc",
}

# Status rule labels, tried in this order (see operators.gencat.derive_status).
GENCAT_DESERTED_RESULTS = ("Desert",)
GENCAT_CANCELLED_RESULTS = ("Desisitment", "Desistiment", "Renúncia")
GENCAT_CANCELLED_PHASES = ("Anul·lació",)
GENCAT_FORMALIZED = "Formalització"
GENCAT_AWARDED = "Adjudicació"
GENCAT_EVALUATION_PHASES = ("Expedient en avaluació",)
GENCAT_PRIOR_PHASES = ("Anunci previ", "Alerta futura", "Consulta preliminar del mercat")
GENCAT_AGGREGATED_PHASES = ("Publicació agregada de contractes",)

# ---------------------------------------------------------------------------
# French gazette (BOAMP) crosswalks
# ---------------------------------------------------------------------------

# type_marche -> nature.
BOAMP_NATURES = {"TRAVAUX": "works", "SERVICES": "services", "FOURNITURES": "supplies"}

# famille values that mark a concession.
BOAMP_CONCESSION_FAMILIES = ("DSP",)

# nature -> (status, notice type).
BOAMP_NATURE_CODES = {
    "APPEL_OFFRE": ("announced", "cn-standard"),
    "ATTRIBUTION": ("awarded", "can-standard"),
    "ANNULATION": ("cancelled", "cn-standard"),
    "PRE-INFORMATION": ("prior-notice", "pin-only"),
    "PERIODIQUE": ("prior-notice", "pin-only"),
    "RECTIFICATIF": ("modified", "can-modif"),
    "MODIFICATION": ("modified", "can-modif"),
    "INTENTION_CONCLURE": ("announced", "veat"),
    "EX_ANTE_VOLONTAIRE": ("announced", "veat"),
    "QUALIFICATION": ("announced", None),
}

# Notice natures the contracts table takes.
BOAMP_KEPT_NATURES = ("APPEL_OFFRE", "ATTRIBUTION", "ANNULATION", "PRE-INFORMATION")

# Procedure keywords in the lower-cased label, first hit wins.
BOAMP_PROCEDURE_KEYWORDS = (
    (("ouvert",), "open"),
    (("restreint",), "restricted"),
    (("négocié", "negocie"), "neg-w-call"),
    (("dialogue",), "comp-dial"),
    (("adapté", "adapte"), "open"),
)

# ---------------------------------------------------------------------------
# French award data (DECP) crosswalks
# ---------------------------------------------------------------------------

# type -> nature.
DECP_NATURES = {"Travaux": "works", "Services": "services", "Fournitures": "supplies"}

# nature labels that mark a concession.
DECP_CONCESSION_NATURES = ("Concession de service public", "Délégation de service public")

# procedure -> procedure type.
DECP_PROCEDURES = {
    "Appel d offres ouvert": "open",
    "Appel d'offres ouvert": "open",
    "Appel d’offres ouvert": "open",
    "Procédure adaptée": "open",
    "Appel d offres restreint": "restricted",
    "Appel d'offres restreint": "restricted",
    "Appel d’offres restreint": "restricted",
    "Procédure négociée restreinte": "restricted",
    "Procédure avec négociation": "neg-w-call",
    "Procédure concurrentielle avec négociation": "neg-w-call",
    "Procedure concurrentielle avec negociation": "neg-w-call",
    "Procédure négociée avec mise en concurrence préalable": "neg-w-call",
    "Marché passé sans publicité ni mise en concurrence préalable": "neg-wo-call",
    "Marché négocié sans publicité ni mise en concurrence préalable": "neg-wo-call",
    "Marché public négocié sans publicité ni mise en concurrence préalable": "neg-wo-call",
    "Dialogue compétitif": "comp-dial",
}

# acheteur_categorie -> authority type.
DECP_AUTHORITY_TYPES = {
    "État": "cga",
    "Région": "ra",
    "Commune": "la",
    "Département": "la",
    "Département outre-mer": "la",
    "Groupement de communes": "la",
    "Syndicat mixte": "la",
    "EPIC": "body-pl",
    "Établissement hospitalier": "body-pl",
}

# ---------------------------------------------------------------------------
# Portuguese portal (BASE) crosswalks
# ---------------------------------------------------------------------------

# First line of tipoContrato -> (nature, is_concession).
BASE_NATURES = {
    "Aquisição de bens móveis": ("supplies", False),
    "Locação de bens móveis": ("supplies", False),
    "Aquisição de serviços": ("services", False),
    "Sociedade": ("services", False),
    "Concessão de serviços públicos": ("services", True),
    "Empreitadas de obras públicas": ("works", False),
    "Concessão de obras públicas": ("works", True),
    "Outros": (None, False),
}

# tipoprocedimento -> procedure type.
BASE_PROCEDURES = {
    "Ajuste Direto Regime Geral": "neg-wo-call",
    "Ajuste direto simplificado": "neg-wo-call",
    "Ajuste direto simplificado ao abrigo da Lei n.º 30/2021, de 21.05": "neg-wo-call",
    "Ajuste Direto Regime Geral ao abrigo do artigo 7º da Lei n.º 30/2021, de 21.05": "neg-wo-call",
    "Consulta Prévia": "neg-w-call",
    "Consulta Prévia Simplificada": "neg-w-call",
    "Consulta prévia ao abrigo do artigo 7º da Lei n.º 30/2021, de 21.05": "neg-w-call",
    "Procedimento de negociação": "neg-w-call",
    "Concurso público": "open",
    "Concurso público simplificado": "open",
    "Concurso limitado por prévia qualificação": "restricted",
    "Ao abrigo de acordo-quadro (art.º 259.º)": "oth-single",
    "Ao abrigo de acordo-quadro (art.º 258.º)": "oth-single",
    "Contratação excluída II": "oth-single",
    "Setores especiais – isenção parte II": "oth-single",
    "Concurso de conceção simplificado": "design-contest",
    "Concurso de ideias simplificado": "design-contest",
}

# Link prefix of a Portuguese contract page; the contract id is appended.
BASE_URL_PREFIX = "https://www.base.gov.pt/Base4/pt/detalhe/?type=contratos&id="

# ---------------------------------------------------------------------------
# Water-sector rules of the tender-journal report
# ---------------------------------------------------------------------------

# Sub-sectors in rule order: key, label, exact 8-digit CPV codes.
# 90481000 appears in the first two lists; the first (wwtp_construction) wins.
WATER_SECTORS = (
    ("wwtp_construction", "WWTP construction", (
        "45252100", "45252120", "45252121", "45252122", "45252123", "45252124", "45252125",
        "45252127", "45252128", "45252130", "45232420", "45232421", "45232440", "90481000")),
    ("sewage_collection", "Sewage collection & services", (
        "90400000", "90410000", "90420000", "90430000", "90440000", "90450000", "90460000",
        "90470000", "90480000", "90481000", "90482000", "45232400", "45232410", "45232411",
        "45232130", "45232430", "45232450", "45232451", "45232452", "45232453", "45232454",
        "45231300", "45231110")),
    ("irrigation", "Irrigation works", ("45232120", "45232121", "45232122", "45232123")),
    ("wtp_construction", "WTP construction", ("45252126", "45252000", "42912350")),
    ("water_distribution", "Water distribution & services", (
        "65111000", "65110000", "65100000", "65130000", "41110000", "41100000", "45231100",
        "45231112", "45232100", "45232150", "45232151", "45232152")),
)

# CPV prefixes that mark a notice as not water when its first CPV has one.
FALSE_POSITIVE_PREFIXES = (
    "45232140", "45232141", "45251250", "09323000", "50721000", "45233", "45234", "45221",
    "34632", "45213", "45215", "45223", "45112", "45212", "44622", "71321",
)

# Search families: name -> patterns; a trailing % matches any further characters.
SEARCH_FAMILIES = (
    ("supply", ("6511%", "6510%", "6513%", "4111%", "4110%")),
    ("sewage", ("9040%", "9041%", "9042%", "9043%", "9044%", "9045%", "9046%", "9047%", "9048%")),
    ("pipelines", ("45231300", "45231110", "4523213%", "4523240%", "4523241%", "4523242%",
                   "4523243%", "4523244%", "4523245%")),
    ("plants", ("45252%", "42912350")),
    ("irrigation", ("4523212%",)),
)

# Units of each currency per euro, as of 24 March 2026.  EUR is 1.
EUR_RATES = {
    "PLN": 4.2743, "CZK": 24.477, "HUF": 389.88, "RON": 5.0951, "GBP": 0.86541,
    "SEK": 10.8238, "DKK": 7.4711, "NOK": 11.2305, "BGN": 1.9558, "CHF": 0.9535,
    "ISK": 147.0,
}

# Language preference of multilingual notice fields.
LANGUAGE_PREFERENCE = ("eng", "ENG", "en", "fra", "FRA", "fr", "deu", "DEU", "de")

# ---------------------------------------------------------------------------
# Tagging rules
# ---------------------------------------------------------------------------

# Water tag by CPV: include prefixes, include exact codes, exclude prefixes,
# exclude exact codes.
WATER_CPV_INCLUDE_PREFIXES = (
    "651", "655", "904", "45231", "45232", "45240", "45247", "45248", "45252", "45253",
    "45259", "4416", "44611", "4212", "38421", "50514", "7163", "90713", "90733", "90913",
)
WATER_CPV_INCLUDE_CODES = ("45262220", "44613500")
WATER_CPV_EXCLUDE_PREFIXES = ("4523214", "4523222", "4523223")
WATER_CPV_EXCLUDE_CODES = ("45232470",)

# Water tag by keyword: case-insensitive and case-sensitive title and authority words.
WATER_TITLE_WORDS = ("aigua", "abastament", "sanejament", "depuradora")
WATER_TITLE_ACRONYMS = ("EDAR", "ETAP")
WATER_AUTHORITY_WORDS = ("aigua",)
WATER_AUTHORITY_ACRONYMS = ("ACA", "ATL")

# ---------------------------------------------------------------------------
# Concession enrichment rules
# ---------------------------------------------------------------------------

# Title tests of a water concession: ordered word pairs and single phrases.
CONCESSION_TITLE_PAIRS = (("abastecimiento", "agua"), ("abastament", "aigua"))
CONCESSION_TITLE_PHRASES = (
    "agua potable", "aigua potable", "alcantarillado", "clavegueram", "saneamiento",
    "sanejament", "depuraci", "ciclo integral", "cicle integral",
)

# Asset types named by title keywords.
ASSET_TYPE_KEYWORDS = (
    ("water_network", ("abastecimiento", "agua potable", "suministro de agua", "abastament", "aigua potable")),
    ("sewer_network", ("alcantarillado", "saneamiento", "clavegueram", "sanejament")),
    ("water_network", ("ciclo integral", "cicle integral")),
    ("sewer_network", ("ciclo integral", "cicle integral")),
    ("wwtp", ("depuraci", "edar")),
)

# Town-council words and the leading phrases tried before them.
TOWN_COUNCIL_WORDS = ("Ayuntamiento", "Concello", "Ajuntament")
TOWN_COUNCIL_LINKS = ("de ", "del ", "d'")
TOWN_COUNCIL_LEADS = ("Pleno", "Alcaldía", "Alcaldia", "Junta de Gobierno", "Consejo de Administración", "Consejo de Administracion")

# Trailing articles of Spanish locality names ('Garriga, La').
LOCALITY_TRAILING_ARTICLES = ("el", "la", "los", "las", "l'", "es", "sa", "ses")
# Leading articles removed by match tier 4, and leading phrases by tier 5.
MATCH_LEADING_ARTICLES = ("l'", "el ", "la ", "les ", "los ", "las ")
MATCH_LEADING_PHRASES = ("vila de ", "ville de ", "vila d'", "ville d'")

# Default assets every locality gets.
DEFAULT_ASSET_TYPES = ("water_network", "sewer_network")
