"""Types found in text columns, against Python's reading of the same values."""

from __future__ import annotations

import re

from blotter.sources import files
from blotter.sources.column_types import column_types, with_found_types

COLUMNS = {
    "flag": ["true", "FALSE", None], "whole": ["0", "-12", "9223372036854775807"], "large": ["9223372036854775808", "1", None],
    "decimal": ["0.5", "-3", "1.0E-5"], "exponent": ["2E7", "1", "0"], "code": ["0942", "1", "2"], "minus_zero": ["-01", "1", "2"],
    "padded": ["007.5", "1", "2"], "spaced": [" 1", "2", "3"], "empty": ["", "1", None], "nothing": [None, None, None],
    "mixed": ["true", "1", None], "line": ["1\n", "2", "3"], "digits": ["١", "2", "3"], "a.b": ["1", None, None],
    "sign": ["-", "1", "2"], "plus": ["+1", "2", "3"], "point": [".5", "1", "2"], "colon": ["1", "2", ":3"], "longer": ["true", "falsely", None],
}


def test_types_survive_the_way_through_text(spark, tmp_path):
    table = spark.createDataFrame(list(zip(*COLUMNS.values())), ", ".join(f"`{c}` string" for c in COLUMNS))
    files.csv_sink(table, str(tmp_path / "text"), files=2)
    text = files.csv_scan(spark, str(tmp_path / "text"), null_value=files.EXPORT_NULL, multi_line=True)
    found = {r["column"]: (r["type"], r["n_values"]) for r in column_types(text).collect()}
    expected = {"flag": "boolean", "whole": "bigint", "large": "double", "decimal": "double", "exponent": "double", "a.b": "bigint"}
    assert found == {c: (expected.get(c, "string"), sum(v is not None for v in values)) for c, values in COLUMNS.items()}
    typed = with_found_types(text)
    assert dict(typed.dtypes) == {c: kind for c, (kind, _) in found.items()}
    assert sorted(r[0] for r in typed.select("code").collect()) == ["0942", "1", "2"]


def test_types_of_an_extract(spark, small, tmp_path):
    portal = files.read_table(spark, small, "portal_extract")
    files.csv_sink(portal, str(tmp_path / "text"))
    text = files.csv_scan(spark, str(tmp_path / "text"), null_value=files.EXPORT_NULL, multi_line=True)
    rows = [r.asDict() for r in text.collect()]

    def kind(values: list[str]) -> str:
        if values and all(v.lower() in ("true", "false") for v in values):
            return "boolean"
        numbers = all(re.fullmatch(r"-?\d+(\.\d+)?(E-?\d+)?", v) and not re.match(r"-?0\d", v) for v in values)
        if not values or not numbers:
            return "string"
        return "bigint" if all("." not in v and "E" not in v and abs(int(v)) < 2 ** 63 for v in values) else "double"
    expected = {c: kind([r[c] for r in rows if r[c] is not None]) for c in text.columns}
    assert {r["column"]: r["type"] for r in column_types(text).collect()} == expected


def test_an_empty_table_has_only_strings(spark):
    assert [tuple(r) for r in column_types(spark.createDataFrame([], "a string, b string")).collect()] == [("a", "string", 0), ("b", "string", 0)]
