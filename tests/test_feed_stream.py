"""Feed files streamed into the warehouse, some of them delivered twice."""

from __future__ import annotations

from licita.sources.tables import SCHEMAS
from licita.sources.warehouse import Warehouse
from licita.streaming.sync import run_feed_stream


def test_rejects_of_a_repeated_delivery_are_kept_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    keyless = spark.createDataFrame([{}, {}], SCHEMAS["decp_awards"]).coalesce(1)
    for delivery in range(2):
        keyless.write.parquet(str(tmp_path / "landing" / str(delivery)))
        run_feed_stream(spark, "decp_awards", str(tmp_path / "landing"), warehouse, str(tmp_path / "checkpoint"))
        found = warehouse.read("rejects").collect()
        assert len(found) == 2
        assert {r["feed"] for r in found} == {"decp_awards"}
