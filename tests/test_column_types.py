"""Storage types follow how numbers are written in a payload."""

import json

from courtsync.plans.payload_jobs import infer_column_types


def test_a_decimal_point_makes_a_double(spark, tmp_path):
    # Made-up response for the test.
    sets = {"result_sets": [{"name": "x", "headers": ["A", "B", "C"], "rows": [[5.0, 5, "1.5"], [7.0, None, "e"]]}]}
    rows = [(1, "boxbasicv3", "ok", json.dumps(sets))]
    spark.createDataFrame(rows, "response_id long, endpoint string, status string, payload string") \
        .write.parquet(str(tmp_path / "responses.parquet"))
    got = {r.column_name: r.spark_type for r in infer_column_types(spark, str(tmp_path)).collect()}
    assert got == {"a": "double", "b": "bigint", "c": "string"}
