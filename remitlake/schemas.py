"""Declared schemas, column limits and the constants the operators share."""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENT_COLUMNS = [
    "tran_id", "tran_amount", "tran_date", "tran_from_account", "tran_to_account",
    "tran_to_bank", "ifsc_code", "tran_status", "tran_type_id", "tran_charges", "status",
]

PAYMENTS = T.StructType([
    T.StructField("tran_id", T.LongType()),
    T.StructField("tran_amount", T.DecimalType(20, 2)),
    T.StructField("tran_date", T.TimestampNTZType()),
    T.StructField("tran_from_account", T.LongType()),
    T.StructField("tran_to_account", T.LongType()),
    T.StructField("tran_to_bank", T.StringType()),
    T.StructField("ifsc_code", T.StringType()),
    T.StructField("tran_status", T.StringType()),
    T.StructField("tran_type_id", T.LongType()),
    T.StructField("tran_charges", T.DecimalType(12, 2)),
    T.StructField("status", T.StringType()),
])

# Limits of the payment table's text columns, counted in UTF-8 bytes, not characters.
PAYMENT_TEXT_LIMITS = {"tran_to_bank": 30, "ifsc_code": 11, "tran_status": 10, "status": 10}

# Precision bounds of the stored amounts: decimal(20,2) and decimal(12,2).
AMOUNT_LIMIT = 10 ** 18
CHARGES_LIMIT = 10 ** 10

BANK_COLUMNS = ["bank_id", "bank_name", "bank_address", "phone_no_1", "phone_no_2",
                "email_1", "email_2", "status"]

BANKS = T.StructType([
    T.StructField("bank_id", T.LongType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("bank_address", T.StringType()),
    T.StructField("phone_no_1", T.LongType()),
    T.StructField("phone_no_2", T.LongType()),
    T.StructField("email_1", T.StringType()),
    T.StructField("email_2", T.StringType()),
    T.StructField("status", T.StringType()),
])

# The bank feed file's seven positional fields and their byte limits (None: a number).
FEED_FIELDS = ["bank_name", "bank_address", "phone_no_1", "phone_no_2",
               "email_id_1", "email_id_2", "status"]
FEED_TEXT_LIMITS = {"bank_name": 30, "bank_address": 50, "email_id_1": 30,
                    "email_id_2": 30, "status": 10}
FEED_PHONE_FIELDS = ["phone_no_1", "phone_no_2"]
FEED_HEADER = "BANK_NAME,BANK_ADDRESS,PHONE_NO_1,PHONE_NO_2,EMAIL_ID_1,EMAIL_ID_2,STATUS"
FEED_FILE_PREFIX = "NEW_BANK_DTLS_"

NOTIFICATION_COLUMNS = ["not_id", "not_date", "account_no", "amount", "tran_status",
                        "to_bank", "cust_phno", "cust_email", "reason"]

PAYMENT_REQUEST_COLUMNS = ["request_id", "requested_at", "amount", "from_account",
                           "to_account", "to_bank", "ifsc", "tran_status", "tran_type",
                           "tran_charges"]

NOTIFICATION_REQUEST_COLUMNS = ["request_id", "requested_at", "account_no", "amount",
                                "tran_status", "to_bank", "phone_no", "email", "reason"]

ERROR_LOG = T.StructType([
    T.StructField("module_name", T.StringType()),
    T.StructField("error_no", T.LongType()),
    T.StructField("error_date", T.TimestampNTZType(), nullable=False),
    T.StructField("error_msg", T.StringType()),
    T.StructField("error_line_no", T.StringType()),
    T.StructField("status", T.StringType()),
])

# List partitioning of the payment table by receiving bank: four named groups of
# three banks each; any other name, and null, falls into the default group.
BANK_GROUPS = {
    "BANK_GROUP_1": ["PUNJAB NATIONAL BANK", "INDIAN BANK", "STATE BANK OF INDIA"],
    "BANK_GROUP_2": ["CANARA BANK", "UNION BANK OF INDIA", "INDIAN OVERSEAS BANK"],
    "BANK_GROUP_3": ["UCO BANK", "BANK OF MAHARASHTRA", "PUNJAB AND SINDH"],
    "BANK_GROUP_4": ["BANK OF INDIA", "BANK OF BARODA", "CENTRAL BANK OF INDIA"],
}
DEFAULT_BANK_GROUP = "BANK_GROUP_DEFAULT"

# Routed outcome per exact status value, and the word used in report file names.
STATUS_WORDS = {"S": "SUCCESS", "F": "FAILURE", "P": "PENDING"}
ROUTED_STATUSES = list(STATUS_WORDS)

DETAIL_HEADER = ",".join(PAYMENT_COLUMNS)
TOTALS_HEADER = "BANK_NAME,TOTAL_TRAN_AMOUNT"

# Module names written to the error log, one per job.
MODULE_BANK_LOAD = "SP_MST_BANK_DTLS"
MODULE_PAYMENTS = "SP_CUST_PAYMENT_DTLS"
MODULE_NOTIFICATIONS = "SP_NOTIFICATIONS"
MODULE_SPLIT = "SP_SPLIT_TRANSACTIONS"
MODULE_TOTALS = "SP_DAILY_BANK_AMOUNT_RPT"
MODULE_DETAILS = "SP_BANK_WISE_TRAN_DTLS_RPT"

# Application error codes the jobs raise after logging.
ERROR_CODE_LOAD = -20455
ERROR_CODE_PROCESS = -20300
