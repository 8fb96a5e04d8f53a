"""Table schemas and constants for results and reports."""

from pyspark.sql.types import DoubleType, StringType, StructType, TimestampType

# Report consumers and their spreadsheets depend on these exact strings.
ACTIVE = "actif"
RETIRED = "Fin de carrière"
UNKNOWN_STATUS = "inconnu"
RETIRED_CONTRACT = "fin de carriere"
UNKNOWN_CONTRACT = "?"
NEEDS_REVIEW = "A verifier"
NO_MATCH_MESSAGE = "Aucun joueur trouvé avec le nom "
NO_NAME_MESSAGE = "Nom absent"
NO_PROFILE_MESSAGE = "Profil non capturé : "
INCOMPLETE_MESSAGE = "Traitement incomplet"

# Market values are in millions. These two sentinels mark missing values; exclude them from sums.
RETIRED_VALUE = -1.0
UNKNOWN_VALUE = 0.0
# Values within this tolerance are considered equal.
VALUE_TOLERANCE = 1e-6

# Minimum similarity score (0-100) for two names to count as the same player.
MATCH_THRESHOLD = 90

# Lineage columns. Together they uniquely identify a row and define the input order.
ORIGIN_COLUMNS = ("source_file", "row_index")

# Column names mapped to their output headers, in output order.
REPORT_HEADERS = {
    "nom": "NOM",
    "nom_inverse": "NOM_INVERSE",
    "dob": "DOB",
    "run_date": "DATE",
    "valeur": "VALEUR",
    "nom2": "NOM2",
    "fin_contrat": "FIN-CONTRAT",
    "controle": "CONTROLE",
}
REPORT_HEADERS_WITH_ORIGIN = REPORT_HEADERS | {
    column: column for column in ORIGIN_COLUMNS
}
CONSOLIDATED_COLUMNS = ("nom", "dob", "run_date", "valeur", "nom2")
CONSOLIDATED_HEADERS = {
    column: REPORT_HEADERS[column] for column in CONSOLIDATED_COLUMNS
}
ROSTER_HEADERS = {"nom": "NOM"}

# Column width is the maximum text length plus padding; consolidated tables cap the width.
COLUMN_PADDING = 2
MAX_COLUMN_WIDTH = 50

# Schema of a single name lookup result.
RESULT_SCHEMA = (
    StructType()
    .add("input_name", StringType())
    .add("matched_name", StringType())
    .add("market_value", DoubleType())
    .add("player_status", StringType())
    .add("contract_end", StringType())
    .add("birth_date", StringType())
    .add("review", StringType())
    .add("error_text", StringType())
    .add("resolved_at", TimestampType())
)
RESULT_FIELDS = tuple(RESULT_SCHEMA.names)

_RESULT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RESULT_SCHEMA
)
REPORT_SCHEMA = (
    "source_file string, row_index bigint, nom string, nom_inverse string, dob string, "
    "run_date string, valeur double, nom2 string, fin_contrat string, controle string"
)
FILES_SCHEMA = "file_path string, modified_at timestamp, file_bytes binary"
PAGES_SCHEMA = "capture_id bigint, url string, fetched_at timestamp, html string"

TABLE_SCHEMAS = {
    "rosters": (
        "source_file string, row_index bigint, nom string, club string, poste string, "
        "remarque string, received_at timestamp"
    ),
    "roster_files": FILES_SCHEMA,
    "report_files": FILES_SCHEMA,
    "player_catalog": (
        "candidate_id bigint, player_name string, href string, club string, poste string, "
        "status_text string, value_text string, birth_date string, contract_end string"
    ),
    "search_pages": PAGES_SCHEMA,
    "profile_pages": PAGES_SCHEMA,
    "report_rows": (
        "source_file string, row_index bigint, nom string, dob string, run_date string, "
        "valeur string, nom2 string, fin_contrat string, controle string, received_at timestamp"
    ),
    "result_store": _RESULT_DDL,
    "result_log": f"result_id bigint, run_id bigint, {_RESULT_DDL}, received_at timestamp",
    "reviewed_pairs": (
        "review_id bigint, input_name string, candidate_id bigint, candidate_name string, "
        "is_match boolean, reviewed_at timestamp"
    ),
    "reviewed_surnames": "label_id bigint, nom string, family_name string, reviewed_at timestamp",
}
