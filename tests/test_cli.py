"""The command line runs jobs against a table folder."""

from __future__ import annotations

import os

from hackney.__main__ import main


def test_nightly_and_load_by_file_commands(spark, tables_root, scratch):
    from hackney import schema as S

    src = f"{scratch}/incoming"
    os.makedirs(src)
    # made-up CSV file: one good trip and one line with an impossible pickup date
    with open(f"{src}/trips_text_2016-01_000.csv", "w", encoding="utf-8") as f:
        f.write(",".join(S.TEXT_FIELDS) + "\n")
        f.write("1,1,2016-01-04 08:00:00,2016-01-04 08:10:00,1,2.0,1,N,119,7,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3\n")
        f.write("2,1,2016-02-30 08:00:00,2016-02-30 08:10:00,1,2.0,1,N,119,7,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3\n")
    assert main(["nightly", "--csv", src, "--out", f"{scratch}/nightly"]) == 0
    assert spark.read.parquet(f"{scratch}/nightly/trips_clean").count() == 1
    tables = f"{tables_root}/sf0.001"
    args = ["load-by-file", "--tables", tables, "--out", f"{scratch}/table", "--ledger", f"{scratch}/ledger"]
    assert main(args) == 0
    assert main(args) == 0
    from hackney.plans.clean_table import read_file_loaded_table
    from hackney.plans.common import clean_trip_records

    assert read_file_loaded_table(spark, f"{scratch}/table").count() == clean_trip_records(spark, tables).count()
