"""Declared schemas of the raw input tables.

Reading with a declared schema (instead of trusting whatever the files say)
makes a job fail early when a delivery changes type or column order.
"""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


USER_INFO = _struct(
    ("uid", LongType()), ("sex", IntegerType()), ("career", IntegerType()),
    ("education", IntegerType()), ("marital", IntegerType()), ("account", IntegerType()),
    ("loan_time", LongType()), ("label", IntegerType()),
)

# Card statements: three integer fields (user, epoch seconds, bank) then twelve amounts, by position.
BILL_DETAIL = _struct(
    ("uid", LongType()), ("time", LongType()), ("bank_id", LongType()),
    ("last_bill_amount", DoubleType()), ("last_pay_amount", DoubleType()),
    ("credit_amount", DoubleType()), ("cur_bill_bal", DoubleType()),
    ("cur_bill_minerapay", DoubleType()), ("cons_num", DoubleType()),
    ("cur_bill_amount", DoubleType()), ("adjust_amount", DoubleType()),
    ("circle_interest", DoubleType()), ("available_amount", DoubleType()),
    ("precash_amount", DoubleType()), ("repay_state", DoubleType()),
)

BROWSE_HISTORY = _struct(
    ("uid", LongType()), ("time", LongType()), ("scan_record", LongType()),
    ("sub_scan_record", IntegerType()),
)

SCORE_REQUEST = _struct(
    ("request_id", LongType()), ("sent_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()), ("payload", StringType()),
)

# Applicants: key, default label, contract and personal attributes, amounts, day offsets and scores.
APPLICANT = _struct(
    ("sk_id_curr", LongType()), ("target", IntegerType()), ("name_contract_type", StringType()),
    ("code_gender", StringType()), ("flag_own_car", StringType()), ("flag_own_realty", StringType()),
    ("cnt_children", IntegerType()), ("amt_income_total", DoubleType()), ("amt_credit", DoubleType()),
    ("amt_annuity", DoubleType()), ("amt_goods_price", DoubleType()), ("name_type_suite", StringType()),
    ("name_income_type", StringType()), ("name_education_type", StringType()),
    ("name_family_status", StringType()), ("name_housing_type", StringType()), ("days_birth", IntegerType()),
    ("days_employed", LongType()), ("own_car_age", DoubleType()), ("occupation_type", StringType()),
    ("weekday_appr_process_start", StringType()), ("hour_appr_process_start", IntegerType()),
    ("organization_type", StringType()), ("ext_source_1", DoubleType()), ("ext_source_2", DoubleType()),
    ("ext_source_3", DoubleType()), ("fondkapremont_mode", StringType()), ("housetype_mode", StringType()),
    ("wallsmaterial_mode", StringType()), ("emergencystate_mode", StringType()),
)

DECLARED = {
    "user_info": USER_INFO,
    "bill_detail": BILL_DETAIL,
    "browse_history": BROWSE_HISTORY,
    "score_request": SCORE_REQUEST,
}
