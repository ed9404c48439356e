"""CSV exports with different columns are imported by header name."""

import gzip

import pytest

from clickscore.sources.history import import_history_csv

COLUMNS = ("line_no", "brand", "price")


def test_columns_are_found_by_each_files_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('line_no,brand,price\n1,"a ""b"", c\\",\n2,, 5 \n3,"",2000123.0\n', newline="")
    (tmp_path / "b.csv").write_text('﻿note,price,brand,line_no\nx,"7\r\n8",Käse,4\n', newline="")
    with gzip.open(tmp_path / "c.csv.gz", "wt") as packed:
        packed.write("price,line_no,brand\n9,5,Z\n")
    (tmp_path / "_SUCCESS").write_text("")
    rows = {tuple(r) for r in import_history_csv(spark, str(tmp_path), COLUMNS).collect()}
    assert rows == {
        (1, 'a "b", c\\', None), (2, None, " 5 "), (3, "", "2000123.0"), (4, "Käse", "7\r\n8"), (5, "Z", "9"),
    }


@pytest.mark.parametrize("header", ["line_no,brand", "line_no,brand,price,price", ""])
def test_missing_or_repeated_column_stops_the_import(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text("line_no,brand,price\n1,a,2\n")
    (tmp_path / "b.csv").write_text(header + "\n1,a,2,3\n")
    with pytest.raises(ValueError, match=r"b\.csv.*" + ("price" if header else "line_no")):
        import_history_csv(spark, str(tmp_path), COLUMNS)


def test_empty_folder_gives_no_rows(spark, tmp_path):
    assert import_history_csv(spark, str(tmp_path), COLUMNS).count() == 0
