"""The partitioned export of the current assortment."""

from dimhistory.plans.history_views import ASSORTMENT_EXPORT_COLUMNS, export_current_assortment, read_current_export
from pyspark.sql import types as T

SCHEMA = (
    "store_id string, sku string, shelf_price double, on_promo boolean, tags array<string>, "
    "dims struct<w: int, h: int>, start_date date, end_date date"
)


def test_empty_and_missing_store_ids_stay_apart(spark, tmp_path):
    ids = ["", None, "007", "7", "a/b=c"]
    history = spark.createDataFrame([(i, f"sku{n}", 1.5, True, ["x"], (1, 2), None, None) for n, i in enumerate(ids)], SCHEMA)
    export_current_assortment(spark, history, str(tmp_path))
    schema = T.StructType([history.schema[c] for c in ASSORTMENT_EXPORT_COLUMNS])
    exported = read_current_export(spark, str(tmp_path), schema)
    assert exported.columns == ASSORTMENT_EXPORT_COLUMNS
    assert {r.sku: r.store_id for r in exported.collect()} == {f"sku{n}": i for n, i in enumerate(ids)}
