"""Test jobs on exports that each have their own schema. All files are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, transform

from riskgrove.boosting.params import Params
from riskgrove.functions import csv_fields


def by_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", substring_index("file_path", "/", -1))


def test_line_level_checks_match_per_field_parsing(spark):
    values = [
        "1",
        "-2.5e3",
        "inf",
        "-inf",
        "40d",
        "0x1p3",
        "1,2",
        " 1",
        "1 ",
        "a b",
        "NA",
        "N",
        "",
    ]
    rows = [([first, second],) for first in values for second in values]
    df = spark.createDataFrame(rows, "fields array<string>")
    fields = col("fields")
    is_unchanged = transform(fields, csv_fields.to_text) == fields
    assert df.filter(
        csv_fields.all_present_and_trimmed(fields) != is_unchanged
    ).isEmpty()
    numeric_df = df.filter(csv_fields.all_numbers(fields))
    casts_match = fields.try_cast("array<double>") == transform(
        fields, csv_fields.to_double
    )
    assert numeric_df.count() == numeric_df.filter(casts_match).count() == 16


def test_join_fields_quotes_only_when_needed(spark):
    fields_by_line = {
        "a b,,1": ["a b", None, "1"],
        ",x": [None, "x"],
        '1,"\t"': ["1", "\t"],
        '"",1': ["", "1"],
        '"1,2","\r"': ["1,2", "\r"],
        ",": [None, None],
        "NA": [None],
    }
    df = spark.createDataFrame(
        list(fields_by_line.items()), "line string, fields array<string>"
    )
    assert df.filter(csv_fields.join_fields(col("fields")) == col("line")).count() == 7
