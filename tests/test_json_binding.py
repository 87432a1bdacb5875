"""Binding rules for request bodies and topic values, case by case."""

import pytest
from pyspark.sql import functions as F

# Made-up bodies, each changing the base body {"first_name":"A","last_name":"B","customer_id":7}.
CASES = [
    ('{"first_name":"A","last_name":"B","customer_id":7}', ("A", "B", 7), None, []),
    ('{"customer_id":7}', ("", "", 7), None, ["missing:first_name", "missing:last_name"]),
    ('{"first_name":null,"last_name":"B","customer_id":7}', (None, "B", 7), None, ["wrong_type:first_name"]),
    ('{"first_name":"A","last_name":"B"}', ("A", "B", None), None, ["missing:customer_id"]),
    ('{"first_name":"A","last_name":"B","customer_id":"7"}', ("A", "B", 7), None, ["wrong_type:customer_id"]),
    ('{"first_name":"A","last_name":"B","customer_id":7.0}', ("A", "B", 7), None, []),
    ('{"first_name":"A","last_name":"B","customer_id":7.5}', ("A", "B", 7), None, ["wrong_type:customer_id"]),
    ('{"first_name":"A","last_name":"B","customer_id":2147483648}', None, "bad_field", []),
    ('{"first_name":5,"last_name":"B","customer_id":7,"x":1}', ("5", "B", 7), None, ["extra:x", "wrong_type:first_name"]),
    ('{"first_name":"A","first_name":"C","last_name":"B","customer_id":-7.9}', ("C", "B", -7), None, ["wrong_type:customer_id"]),
    ('{"first_name":{"a":1},"last_name":"B","customer_id":7}', None, "bad_field", ["wrong_type:first_name"]),
    ('{"first_name":"A","last_name":"B","customer_id":true}', None, "bad_field", ["wrong_type:customer_id"]),
    ('{"first_name":1.50,"last_name":1e2,"customer_id":7}', ("1.50", "1e2", 7), None, ["wrong_type:first_name", "wrong_type:last_name"]),
    ('{"first_name":10.0,"last_name":true,"customer_id":7e0}', ("10.0", "true", 7), None, ["wrong_type:first_name", "wrong_type:last_name"]),
    ('{"first_name":"A","last_name":"B","customer_id":7.' + "9" * 45 + "}", ("A", "B", 7), None, None),
    ('{"first_name":{"a":1,"a":2},"last_name":"B","customer_id":7}', None, "bad_field", ["wrong_type:first_name"]),
    ('{"first_name":"A","last_name":"B","customer_id":{"a":1,"a":2}}', None, "bad_field", ["wrong_type:customer_id"]),
    ('{"first_name":"A","last_name":[{"a":1,"a":2}],"customer_id":7}', None, "bad_field", ["wrong_type:last_name"]),
    ('{"first_name":"A","first_name":{"a":1,"a":2},"last_name":"B","customer_id":7}', None, "bad_field", ["wrong_type:first_name"]),
    ('{"first_name":{"a":1,"a":2},"first_name":"A","last_name":"B","customer_id":7}', ("A", "B", 7), None, []),
    ('{"first_name":"A","last_name":"B","customer_id":NaN}', None, "malformed", ["malformed"]),
    ('{"first_name":"A","last_name":"B","customer_id":7,"x":-Infinity}', None, "malformed", ["malformed"]),
    ('{"first_name":"A","last_name":"B","customer_id":79999999999999999999e-19}', ("A", "B", 7), None, ["wrong_type:customer_id"]),
    ('{"first_name":"A","last_name":"B","customer_id":-0.0021474836480000e12}', ("A", "B", -2147483648), None, []),
    ('{"first_name":"A","last_name":"B","customer_id":21474836480e-1}', None, "bad_field", []),
    ('{"first_name":"A","last_name":"B","customer_id":3e-99999999999}', ("A", "B", 0), None, ["wrong_type:customer_id"]),
    ('{"first_name":"A","last_name":"B","customer_id":0e5}', ("A", "B", 0), None, []),
    ('{"first_name":-0,"last_name":-0.0,"customer_id":-0}', ("-0", "-0.0", 0), None, ["wrong_type:first_name", "wrong_type:last_name"]),
    ('{bad', None, "malformed", ["malformed"]),
    ('[1]', None, "not_object", ["not_object"]),
    ('', None, "malformed", ["malformed"]),
]


def test_text_after_the_value_is_malformed(spark):
    # Bodies made up for the test.
    from pyspark.sql import functions as F

    from framekit.functions.json_binding import json_shape

    cases = {
        '{"a":1}': True, ' {"a":1}\n': True, '{"a":1} {"z":1}': False, '{"a":1} junk': False, '{"a":1}]': False, '{"a":1}}': False,
        '{"x":{"a":1,"a":2}}': True, '{"a":1,"a":2}': True, "{'a':1}": False, "[1]": True, "1, 2": False, "": False, "null": True,
    }
    df = spark.createDataFrame([(c,) for c in cases], "body string")
    found = {r.body: r.ok for r in df.select("body", json_shape(F.col("body"))[0].alias("ok")).collect()}
    assert found == cases
