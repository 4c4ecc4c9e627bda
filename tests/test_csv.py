"""Test reading and writing CSV files. All file contents are synthetic."""

import csv
import gzip
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskgrove.functions.csv_fields import split_fields
from riskgrove.sources.tables import create_local_df

EXPORT_CSV = """,X1,X2,Y
ID,LIMIT_BAL,AGE,default payment next month
1,1000,30,1
2,2500,41,0
3,5e+05,52,0
"""


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a,"\\$ é'), min_size=1), min_size=30, max_size=30))
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_local_df(
        spark, zip(buffer.getvalue().splitlines()), "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records
