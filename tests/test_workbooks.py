"""The workbook reader and the clean fleet made from workbooks, on small workbooks built here."""

import zipfile

import pytest

from fleetscope.operators.clean import MissingColumnsError
from fleetscope.plans import jobs

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, sheets, strings=()):
    """An XLSX file from the rows' XML of each sheet; the second part of the name order is not the order of the sheets."""
    with zipfile.ZipFile(path, "w") as z:
        listed = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="r{i}"/>' for i in range(len(sheets)))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/sheet{9 - i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        for i, rows in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{9 - i}.xml", f'<worksheet xmlns="{MAIN}"><cols><col min="1"/></cols><sheetData>{rows}</sheetData></worksheet>')
        if strings:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")


def row(*cells, r=None):
    of = lambda c: f'<c t="inlineStr"><is><t>{c}</t></is></c>' if c is not None else "<c/>"
    return f"<row{f' r=\"{r}\"' if r else ''}>{''.join(map(of, cells))}</row>"


def test_first_row_over_all_workbooks_stays(spark, tmp_path, scratch):
    # Made-up exports: headers differ, and one aircraft is listed in both.
    write_workbook(tmp_path / "b.xlsx", [row("Operator", "Aircraft", "Tail Number") + row("Air One", "A320", "R1") + row("Air One", "A321", "R2")])
    write_workbook(tmp_path / "B a.xlsx", [row("reg", "TYPE", "airline", "nation") + row("R2", "B738", " Air  One ", "Chile", r=7) + row("R2", "B739", "Air One") + row("", "nan", "Air One")])
    (tmp_path / "notes.txt").write_text("not a workbook")
    table = jobs.clean_fleet_from_workbooks(spark, str(tmp_path), f"{scratch}/fleet")
    assert table.columns == ["source_file", "sheet_row", "airline_name", "country", "aircraft_type", "registration", "msn", "total_fleet_size", "cleaned_at"]
    assert sorted(tuple(r)[:6] for r in table.collect()) == [("B a.xlsx", 7, "Air One", "Chile", "B738", "R2"), ("b.xlsx", 2, "Air One", None, "A320", "R1")]
    # A rerun replaces the table.
    assert jobs.clean_fleet_from_workbooks(spark, str(tmp_path), f"{scratch}/fleet").count() == 2


def test_missing_columns_are_listed_with_the_workbook(spark, tmp_path, scratch):
    write_workbook(tmp_path / "good.xlsx", [row("airline", "type")])
    write_workbook(tmp_path / "poor.xlsx", [row("nation", "airline") + row("Chile", "Air One")])
    with pytest.raises(MissingColumnsError, match="workbook poor.xlsx: aircraft_type"):
        jobs.clean_fleet_from_workbooks(spark, str(tmp_path), f"{scratch}/fleet")
