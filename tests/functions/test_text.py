"""Tests for null markers, header normalization and masking. All email addresses are synthetic."""

from pyspark.sql import functions as F

from starmart.functions.plan_types import ANNUAL, MONTHLY, ONE_TIME, UNKNOWN, plan_type
from starmart.functions.text import (
    ascii_lower,
    header_name,
    mask_email,
    null_if_missing,
)
from tests.support.compare import rows
from tests.support.frames import evaluate_column_function, make_df


def test_null_if_missing_matches_only_exact_markers(spark):
    missing = dict.fromkeys([None, "", "NA", "N/A", "NULL", "null", "NaN", "None"])
    expected = missing | {
        text: text for text in [" ", " NA", "na", "none", "Null", "0"]
    }
    assert evaluate_column_function(spark, null_if_missing, expected) == expected


def test_mask_email_preserves_domain_and_ends_of_long_local_part(spark):
    expected = {
        "alice@x": "a***e@x",
        "abc@x": "a*c@x",
        "ab@x": "**@x",
        "a@x": "*@x",
        "@x": "@x",
        "abc@": "a*c@",
        "abc@d@e": "a*c@d@e",
        " Bob@X ": " **b@X ",
        "😀é😀😀@x": "😀**😀@x",
        "plain": "plain",
        None: None,
    }
    assert evaluate_column_function(spark, mask_email, expected) == expected


def test_header_name_trims_lowercases_and_replaces_spaces(spark):
    expected = {" User Id ": "user_id", "A  B": "a__b", "": ""}
    assert evaluate_column_function(spark, header_name, expected) == expected


def test_ascii_lower_preserves_non_ascii_characters(spark):
    assert evaluate_column_function(spark, ascii_lower, ["AÉZ"]) == {"AÉZ": "aÉz"}


def test_plan_type_uses_first_match_and_falls_back_to_code_for_null_label(spark):
    expected = [
        ("Annual subscription", "X", MONTHLY),
        ("Once a year", "X", ONE_TIME),
        ("One time", "ONETIME", UNKNOWN),
        ("BIYEARLY", None, ANNUAL),
        (None, "ANNUALLY", ANNUAL),
        (None, None, UNKNOWN),
    ]
    plans = make_df(spark, "label string, code string", [row[:2] for row in expected])
    assert (
        rows(plans.withColumn("type", plan_type(F.col("label"), F.col("code"))))
        == expected
    )


def test_plan_type_accepts_custom_keywords(spark):
    def weekly_plan_type(label):
        return plan_type(label, label, {"Weekly": ("week",)})

    expected = {"Each week": "Weekly", "Once": UNKNOWN}
    assert evaluate_column_function(spark, weekly_plan_type, expected) == expected
