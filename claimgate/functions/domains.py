"""Fixed vocabularies of the claims drops: field lists, value domains and ids.

These values define the file layouts and the data contracts, so they are kept
here as plain lists in their natural order.
"""

# The 32 fields of a snapshot file, in file order.
SNAPSHOT_FIELDS = [
    "batch_date", "source_system", "claim_id", "claim_version", "policy_id", "customer_id",
    "employer_id", "provider_id", "claim_type", "lodgement_channel", "jurisdiction", "loss_date",
    "report_date", "open_date", "liability_decision", "liability_decision_date", "close_date",
    "claim_status", "status_effective_date", "injury_code", "injury_severity", "r_tw_flag",
    "r_tw_date", "claim_amount_incurred", "paid_amount_to_date", "reserve_amount", "currency",
    "sensitive_flag", "pii_class", "record_hash", "ingest_ts", "last_updated_ts",
]

# The 10 fields of an events file, in file order (stored positionally as COL_1..COL_10).
EVENT_FIELDS = [
    "batch_date", "claim_id", "event_ts", "event_type", "old_status", "new_status",
    "amount_delta", "currency", "source_system", "note",
]

# Lineage columns added to every RAW row at load.
SNAPSHOT_LINEAGE = ["src_filename", "src_file_row_number", "loaded_at"]
EVENT_LINEAGE = ["src_filename", "src_file_row_number", "load_ts"]

# Header names a snapshot file must carry (the snapshot contract's required fields).
SNAPSHOT_REQUIRED = [
    "batch_date", "claim_id", "policy_id", "customer_id", "loss_date", "report_date",
    "claim_status", "claim_amount_incurred", "paid_amount_to_date", "reserve_amount", "pii_class",
]

# Header names an events file must carry: all ten fields.
EVENTS_REQUIRED_HEADER = list(EVENT_FIELDS)

# Fields the events row contract requires a value for.
EVENTS_REQUIRED_VALUES = [
    "batch_date", "claim_id", "event_ts", "event_type", "currency", "source_system", "note",
]

# Money columns of the snapshot.
MONEY_FIELDS = ["claim_amount_incurred", "paid_amount_to_date", "reserve_amount"]

# Date columns of the snapshot (yyyy-MM-dd).
SNAPSHOT_DATE_FIELDS = [
    "batch_date", "loss_date", "report_date", "open_date", "liability_decision_date",
    "close_date", "status_effective_date", "r_tw_date",
]

# Timestamp columns of the snapshot (yyyy-MM-dd HH:mm:ss, space or T separator).
SNAPSHOT_TIMESTAMP_FIELDS = ["ingest_ts", "last_updated_ts"]

# Allowed claim statuses in the snapshot contract.
CLAIM_STATUSES = ["OPEN", "PENDING", "PAID", "DENIED", "CLOSED", "REOPENED"]

# Sensitivity classes (snapshot contract and the C4 domain control).
PII_CLASSES = ["NONE", "LOW", "MEDIUM", "HIGH"]

# Event types allowed by the events row contract.
CONTRACT_EVENT_TYPES = ["CREATED", "UPDATED", "STATUS_CHANGE", "PAYMENT", "NOTE", "ADJUSTMENT"]

# Event types approved by the C5 warning control (ADJUSTMENT is not among them).
APPROVED_EVENT_TYPES = ["CREATED", "UPDATED", "STATUS_CHANGE", "PAYMENT", "NOTE"]

# Declared column sensitivity classes; all other columns carry none.
COLUMN_CLASSIFICATION = {
    "customer_id": "MEDIUM",
    "policy_id": "LOW",
    "provider_id": "LOW",
    "claim_id": "LOW",
}

# Curated claim state columns (also the output of the deduplicated batch).
STATE_COLUMNS = [
    "claim_id", "batch_date", "policy_id", "customer_id", "claim_amount_incurred",
    "paid_amount_to_date", "reserve_amount", "loss_date", "report_date", "claim_status",
    "pii_class", "loaded_at",
]

MART_COLUMNS = [
    "batch_date", "claim_count", "total_amount", "paid_claim_count", "denied_claim_count",
    "refresh_ts",
]

# Control ids of the shipped register.
C1_SCHEMA = "C1_SCHEMA"
C2_NON_NEGATIVE = "C2_DQ_NON_NEGATIVE"
C3_ROW_RECON = "C3_RECON_ROWCOUNT"
C4_PII_DOMAIN = "C4_CLASSIFICATION_DOMAIN"
C5_EVENT_DOMAIN = "C5_EVENT_DOMAIN"
C6_RUN_AUDIT = "C6_RUN_AUDIT"
C7_GATE = "C7_PROMOTION_GATE"
C8_DUPLICATE_KEY = "C8_DUPLICATE_CLAIM_ID"

# Result statuses.
PASS, FAIL, ERROR, SKIP = "PASS", "FAIL", "ERROR", "SKIP"
FAILED_STATUSES = [FAIL, ERROR]

# Fixed labels written to the evidence tables.
NIGHTLY_DATASET = "CLAIMS_NIGHTLY"
PROMOTED_DATASET = "CLAIMS_SNAPSHOT"
PROMOTED_STATUS = "PROMOTED"
WITHDRAWN_STATUS = "WITHDRAWN"
NEGATIVE_AMOUNT_MESSAGE = "Negative financial amount"
DUPLICATE_KEY_MESSAGE = "Duplicate claim id in batch"

# Number of duplicate keys listed in the C8 details; counts stay exact.
DUPLICATE_KEY_LIST_LIMIT = 100
