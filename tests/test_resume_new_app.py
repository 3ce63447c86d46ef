"""A lake run stopped in one application is finished by another one."""

import json
import os
import subprocess
import sys
import textwrap
import uuid
from pathlib import Path

import pytest

from saleslake.plans import lake
from saleslake.sources.lake import open_lake
from saleslake.sources.tables import SourceTables
from tests.oracle import sql_rows

ROOT = Path(__file__).resolve().parent.parent

RESUME_SCRIPT = textwrap.dedent(
    """
    import json, sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    from saleslake.plans import lake
    from saleslake.sources.lake import open_lake
    from saleslake.sources.tables import SourceTables

    root, database, source, out = sys.argv[2:6]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.sql.warehouse.dir", root + "/warehouse").getOrCreate())
    lk = open_lake(spark, root=root + "/lake", database=database)
    report = lake.run_lake(lk, SourceTables(spark, source), run="nightly")
    audit = {r.table_name: r.row_count for r in lake.layer_audit(lk).collect()}
    rows = [[r.sales_year, r.sales_month, str(r.sum_sales), str(r.sum_commission), r.order_volume] for r in report.collect()]
    json.dump({"report": rows, "audit": audit}, open(out, "w"))
    spark.stop()
    """
)


def test_second_application_finishes_the_run(spark, sf0001, tmp_path):
    database = f"resume_{uuid.uuid4().hex[:8]}"
    lk = open_lake(spark, root=str(tmp_path / "lake"), database=database)
    with pytest.raises(lake.LakeStopped):
        lake.run_lake(lk, SourceTables(spark, sf0001), run="nightly", stop_after="silver_listing")
    script = tmp_path / "resume.py"
    script.write_text(RESUME_SCRIPT)
    out = tmp_path / "out.json"
    subprocess.run(
        [sys.executable, str(script), str(ROOT), str(tmp_path), database, sf0001, str(out)],
        check=True, timeout=900, env=dict(os.environ),
    )
    result = json.loads(out.read_text())
    _, expected = sql_rows(sf0001, lake.MONTHLY_SALES_SQL)
    got = [(y, m, None if s == "None" else s, None if c == "None" else c, n) for y, m, s, c, n in result["report"]]
    want = [(y, m, None if s is None else str(s), None if c is None else str(c), n) for y, m, s, c, n in expected]
    assert got == want
    _, audit = sql_rows(sf0001, lake.LAYER_AUDIT_SQL)
    assert result["audit"] == {name: count for name, _layer, count in audit}
