"""Dropped lines against SQL on the test tables and against hand-made texts."""

from __future__ import annotations

import duckdb
import pytest
from trip_checks import assert_same_rows

from hackney.llm.line_dedup import DEDUPLICATED_LINES_SQL, deduplicated_lines, drop_repeated_lines


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_lines_equal_those_of_sql(spark, tables_root, table_set):
    tables = f"{tables_root}/{table_set}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    expected = con.execute(DEDUPLICATED_LINES_SQL).fetchall()
    got = deduplicated_lines(spark, tables)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    assert sum(r[2] for r in expected) > 0


def _rows(spark, rows, **options):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, hash string, deal int").repartition(4)
    return sorted(map(tuple, drop_repeated_lines(docs, **options).collect()), key=str)


def test_odd_lines(spark):
    # made-up texts: case, white space, umlauts, short lines, blank lines, NULL and repeated rows
    rows = [
        (1, "Read the NOTICE first\n\nown line of one\n"),
        (2, " \t read the notice FIRST\r\nshort\nshort"),
        (3, "Ünder the bridge\nread the notice first\nread the notice first"),
        (4, "ünder the bridge\nshort\n"),
        (5, None),
        (6, ""),
        (7, "read the notice first"),
        (8, "only here twice\nonly here twice"),
        (8, "only here twice\nonly here twice"),
        (None, "read the notice first"),
    ]
    assert _rows(spark, rows) == sorted(
        [
            (1, "Read the NOTICE first\n\nown line of one\n", 4, 0),
            (2, "short\nshort", 3, 1),
            (3, "Ünder the bridge", 3, 2),
            (4, "ünder the bridge\nshort\n", 3, 0),
            (5, "", 1, 0),
            (6, "", 1, 0),
            (7, "", 1, 1),
            (8, "only here twice\nonly here twice", 2, 0),
            (8, "only here twice\nonly here twice", 2, 0),
            (None, "read the notice first", 1, 0),
        ],
        key=str,
    )
    assert [r[3] for r in _rows(spark, rows, least_documents=5)] == [0] * len(rows)
    assert _rows(spark, []) == []


def test_a_line_of_every_document_and_a_very_long_text(spark):
    shared = [(i, f"all documents hold this\nline {i} stands alone") for i in range(3000)]
    long = (3000, "\n".join(["all documents hold this", *(f"line {i} of the long text" for i in range(20_000))]))
    got = {r[0]: r for r in _rows(spark, [*shared, long])}
    assert got[0][3] == 0 and {r[3] for i, r in got.items() if i} == {1}
    assert got[3000][1] == long[1].split("\n", 1)[1]


def test_no_python_in_the_plan(spark, tables_root, capsys):
    deduplicated_lines(spark, f"{tables_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
